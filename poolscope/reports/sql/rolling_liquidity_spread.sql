SELECT pair_id, snapshot_id, created_at,
    if(n < 5, NULL, avg(liquidity) OVER last_5m) AS mean_5m,
    if(n < 5, NULL, stddev_samp(liquidity) OVER last_5m)
        * sign(max(liquidity) OVER last_5m - min(liquidity) OVER last_5m) AS stddev_5m,
    if(n < 60, NULL, avg(liquidity) OVER last_1h) AS mean_1h,
    if(n < 60, NULL, stddev_samp(liquidity) OVER last_1h)
        * sign(max(liquidity) OVER last_1h - min(liquidity) OVER last_1h) AS stddev_1h,
    if(n < 1440, NULL, avg(liquidity) OVER last_1d) AS mean_1d,
    if(n < 1440, NULL, stddev_samp(liquidity) OVER last_1d)
        * sign(max(liquidity) OVER last_1d - min(liquidity) OVER last_1d) AS stddev_1d
FROM {{filled_history}}
WINDOW last_5m AS (PARTITION BY pair_id ORDER BY n ROWS 4 PRECEDING),
    last_1h AS (PARTITION BY pair_id ORDER BY n ROWS 59 PRECEDING),
    last_1d AS (PARTITION BY pair_id ORDER BY n ROWS 1439 PRECEDING)
