SELECT pair_id, minute AS time,
    (count(*) OVER last_5m)::INT AS minutes_5m,
    100 / 5 * count(*) FILTER (traded) OVER last_5m AS pct_active_5m,
    avg(liquidity) OVER last_5m AS liquidity_5m,
    sum(fees) OVER last_5m AS fees_5m,
    if(liquidity_5m > 0, fees_5m * 100 * 1440 / 5 / liquidity_5m, NULL) AS fee_yield_5m,
    (count(*) OVER last_1h)::INT AS minutes_1h,
    100 / 60 * count(*) FILTER (traded) OVER last_1h AS pct_active_1h,
    avg(liquidity) OVER last_1h AS liquidity_1h,
    sum(fees) OVER last_1h AS fees_1h,
    if(liquidity_1h > 0, fees_1h * 100 * 1440 / 60 / liquidity_1h, NULL) AS fee_yield_1h,
    (count(*) OVER last_1d)::INT AS minutes_1d,
    100 / 1440 * count(*) FILTER (traded) OVER last_1d AS pct_active_1d,
    avg(liquidity) OVER last_1d AS liquidity_1d,
    sum(fees) OVER last_1d AS fees_1d,
    if(liquidity_1d > 0, fees_1d * 100 * 1440 / 1440 / liquidity_1d, NULL) AS fee_yield_1d
FROM {{minute_closes}}
WINDOW last_5m AS (PARTITION BY pair_id ORDER BY minute RANGE INTERVAL 4 MINUTES PRECEDING),
    last_1h AS (PARTITION BY pair_id ORDER BY minute RANGE INTERVAL 59 MINUTES PRECEDING),
    last_1d AS (PARTITION BY pair_id ORDER BY minute RANGE INTERVAL 1439 MINUTES PRECEDING)
