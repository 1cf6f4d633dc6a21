SELECT pair_id, avg(liquidity) AS mean_liquidity, 100 * sum(fee_delta) / mean_liquidity AS fee_to_tvl,
    arg_max(price, n) / arg_min(price, n) AS price_ratio,
    100 * (sqrt(price_ratio) - 1) ** 2 / (1 + price_ratio) AS divergence_loss,
    fee_to_tvl - divergence_loss AS net_return
FROM (FROM {{poll_deltas}} QUALIFY minute >= max(minute) OVER () - INTERVAL 24 HOURS)
GROUP BY pair_id HAVING mean_liquidity > 0 AND arg_min(price, n) > 0 AND arg_max(price, n) > 0
