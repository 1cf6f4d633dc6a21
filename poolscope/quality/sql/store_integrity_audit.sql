WITH counts AS (
    SELECT 'tokens' AS table_name, count(*) AS checked_rows,
        count(*) - count(DISTINCT id) AS "unique:id",
        count(*) - count(DISTINCT mint) AS "unique:mint",
        count(*) FILTER (id NOT IN (SELECT unnest([mint_x_id, mint_y_id]) FROM pairs)) AS unused
    FROM tokens
    UNION ALL BY NAME
    SELECT 'pairs' AS table_name, count(*) AS checked_rows,
        count(*) - count(DISTINCT id) AS "unique:id",
        count(*) - count(DISTINCT pair_address) AS "unique:pair_address",
        count(*) FILTER (mint_x_id NOT IN (SELECT id FROM tokens)) AS "foreign_key:mint_x_id",
        count(*) FILTER (mint_y_id NOT IN (SELECT id FROM tokens)) AS "foreign_key:mint_y_id",
        count(*) FILTER (mint_x_id = mint_y_id) AS same_token,
        count(*) FILTER (id NOT IN (SELECT pair_id FROM pair_history)) AS no_history
    FROM pairs
    UNION ALL BY NAME
    SELECT 'pair_history' AS table_name, count(*) AS checked_rows,
        count(*) FILTER (pair_id NOT IN (SELECT id FROM pairs)) AS "foreign_key:pair_id",
        count(*) - count(DISTINCT (pair_id, snapshot_id)) AS "unique:poll",
        count(*) - count(DISTINCT (pair_id, minute)) AS "unique:minute"
    FROM {{history_utc}}
)
SELECT table_name, rule, checked_rows, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, checked_rows)) INTO NAME rule VALUE violations)
