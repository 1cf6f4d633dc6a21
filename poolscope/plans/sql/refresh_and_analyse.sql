WITH added AS (SELECT * FROM {{refresh_store}} WHERE is_new),
all_history AS (
    SELECT * EXCLUDE (minute, hour) FROM {{history_utc}}
    UNION ALL
    SELECT created_at, pair_id, price, liquidity, cumulative_trade_volume, cumulative_fee_volume, snapshot_id
    FROM added
), addresses AS (SELECT pair_id, pair_address FROM added UNION SELECT id, pair_address FROM pairs)
SELECT pair_address, * EXCLUDE (pair_address)
FROM (WITH pair_history AS (FROM all_history) SELECT * FROM {{pair_history_analysis}})
LEFT JOIN addresses USING (pair_id)
