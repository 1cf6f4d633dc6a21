SELECT seen.*, count(*) OVER of_mint AS symbols, tokens.symbol AS stored_symbol
FROM (
    SELECT mint, symbol, count(*) AS sightings, min(snapshot_id) AS first_snapshot_id
    FROM {{stack_token_sides}} WHERE mint IS NOT NULL AND symbol IS NOT NULL GROUP BY ALL
) AS seen
LEFT JOIN tokens USING (mint)
WINDOW of_mint AS (PARTITION BY mint)
QUALIFY symbols > 1 OR (tokens.id IS NOT NULL AND seen.symbol IS DISTINCT FROM tokens.symbol)
