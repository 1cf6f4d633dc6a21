WITH coarse AS (
    SELECT created_at, pair_id, snapshot_id, COLUMNS('price|liquidity|cumulative')::FLOAT::DOUBLE
    FROM pair_history
)
SELECT * FROM (WITH pair_history AS (FROM coarse) SELECT * FROM {{pair_history_analysis}})
