WITH RECURSIVE links AS (
    SELECT id, unnest([mint_x_id, mint_y_id]) AS source, unnest([mint_y_id, mint_x_id]) AS target FROM pairs
    WHERE mint_x_id IN (SELECT id FROM tokens) AND mint_y_id IN (SELECT id FROM tokens)
), reachable AS (
    SELECT id AS token_id, id AS origin FROM tokens
    UNION
    SELECT target, origin FROM reachable JOIN links ON source = token_id WHERE origin < target
), members AS (SELECT token_id, min(origin) AS component_id FROM reachable GROUP BY ALL),
sizes AS (
    SELECT component_id, count(DISTINCT token_id) AS component_tokens, count(DISTINCT id) AS component_pools
    FROM members LEFT JOIN links ON source = token_id GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (component_id)
