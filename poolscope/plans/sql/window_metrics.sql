-- One row per window for each row of `kept`, a selection of filled history that the outer statement defines.
WITH volumes AS (
    SELECT *,
        cumulative_trade_volume - lag(cumulative_trade_volume) OVER series AS trade_volume,
        filled - lag(filled) OVER series AS fee_volume
    FROM kept
    WINDOW series AS (PARTITION BY pair_id ORDER BY n)
), windows AS (
    SELECT *,
        unnest([5, 15, 30, 60, 360, 720, 1440]) AS w,
        unnest(['5m', '15m', '30m', '1h', '6h', '12h', '1d']) AS window_label
    FROM volumes
), sums AS (
    SELECT *,
        if(count(trade_volume) OVER f = w, sum((trade_volume > 0)::INT) OVER f / w * 100, NULL) AS activity,
        if(count(*) OVER f = w, avg(liquidity) OVER f, NULL) AS mean,
        if(count(fee_volume) OVER f = w, sum(fee_volume) OVER f, NULL) AS fees,
        stddev_samp(liquidity) OVER f AS deviation
    FROM windows
    WINDOW f AS (PARTITION BY pair_id, w ORDER BY n ROWS BETWEEN w - 1 PRECEDING AND CURRENT ROW)
)
SELECT *,
    nullif(fees * 100 * 1440 / w * if(mean = 0, 'inf'::DOUBLE, 1 / mean), 'nan') AS fee_yield,
    nullif(fees * 100 * 1440 / w * if(mean + deviation = 0, 'inf'::DOUBLE, 1 / (mean + deviation)), 'nan')
        AS adjusted_yield
FROM sums
