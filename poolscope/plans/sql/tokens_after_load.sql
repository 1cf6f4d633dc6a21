-- The token table once `records` have been loaded.
SELECT *, false AS is_new FROM tokens
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM tokens) + row_number() OVER (ORDER BY snapshot_id, side, page, pos),
    mint, symbol, true
FROM (
    SELECT * FROM {{token_sightings}} ANTI JOIN tokens USING (mint)
    WHERE mint IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mint ORDER BY snapshot_id, side, page, pos) = 1
)
