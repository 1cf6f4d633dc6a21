SELECT pair_id, time_bucket(INTERVAL 5 MINUTES, created_at) AS bar_start, count(*) AS polls,
    arg_min(price, n) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, n) AS close_price, avg(liquidity) AS mean_liquidity
FROM {{poll_deltas}} GROUP BY ALL
