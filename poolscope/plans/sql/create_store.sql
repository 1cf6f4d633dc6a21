WITH counts AS (
    SELECT 'tokens' AS object_name, count(*) AS row_count, count(COLUMNS(*)) FROM tokens
    UNION ALL BY NAME
    SELECT 'pairs' AS object_name, count(*) AS row_count, count(COLUMNS(*)) FROM pairs
    UNION ALL BY NAME
    SELECT 'pair_history' AS object_name, count(*) AS row_count, count(COLUMNS(*)) FROM pair_history
    UNION ALL BY NAME
    SELECT 'v_pair_history' AS object_name, count(*) AS row_count, count(COLUMNS(*))
    FROM {{pair_history_view}}
)
SELECT object_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (object_name, row_count)) INTO NAME column_name VALUE filled)
