SELECT pair_id, hour AS hour_start, count(*) AS polls, count(*) FILTER (trade_delta > 0) AS trading_polls,
    arg_min(price, n) AS open_price, max(price) AS high_price, min(price) AS low_price,
    arg_max(price, n) AS close_price, avg(liquidity) AS mean_liquidity,
    sum(trade_delta) AS trade_volume, sum(fee_delta) AS fee_volume,
    if(mean_liquidity > 0, 2400 * fee_volume / mean_liquidity, NULL) AS fee_yield
FROM {{poll_deltas}} GROUP BY pair_id, hour
