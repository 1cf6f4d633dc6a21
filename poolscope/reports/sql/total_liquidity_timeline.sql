WITH readings AS (
    SELECT *, max(minute) OVER () AS newest,
        unnest(generate_series(minute, minute + INTERVAL 4 MINUTES, INTERVAL 1 MINUTE)) AS time
    FROM {{minute_closes}}
), live AS (
    SELECT pair_id, time, max(minute) AS polled_at, arg_max(liquidity, minute) AS liquidity
    FROM readings WHERE time <= newest GROUP BY ALL
)
SELECT time, count(*) AS live_pairs, count(*) FILTER (polled_at = time) AS polled_pairs,
    sum(liquidity) AS total_liquidity,
    if(total_liquidity > 0, max(liquidity) / total_liquidity, NULL) AS largest_share
FROM live GROUP BY time
