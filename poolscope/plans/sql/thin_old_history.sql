WITH marked AS (SELECT *, minute >= max(minute) OVER () - INTERVAL 24 HOURS AS recent FROM {{filled_history}})
SELECT created_at, pair_id, price, liquidity, cumulative_trade_volume,
    if(recent, cumulative_fee_volume, filled) AS cumulative_fee_volume, snapshot_id,
    if(recent, 1, count(*) OVER pair_hour) AS source_rows
FROM marked
WINDOW pair_hour AS (PARTITION BY pair_id, hour, recent)
QUALIFY recent OR n = max(n) OVER pair_hour
