WITH earnings AS (
    SELECT pair_id, sum(fee_delta) AS fees, avg(liquidity) AS mean_liquidity,
        100 * sum(fee_delta) / avg(liquidity) AS fee_to_tvl
    FROM (FROM {{poll_deltas}} QUALIFY minute >= max(minute) OVER () - INTERVAL 24 HOURS)
    GROUP BY ALL HAVING mean_liquidity > 0
)
SELECT least(mint_x_id, mint_y_id) AS token_a, greatest(mint_x_id, mint_y_id) AS token_b,
    (row_number() OVER (PARTITION BY token_a, token_b ORDER BY fee_to_tvl DESC, pair_id))::INT AS place,
    pair_id, count(*) OVER (PARTITION BY token_a, token_b) AS pools, bin_step, fees, mean_liquidity, fee_to_tvl
FROM earnings JOIN pairs ON id = pair_id
QUALIFY place <= 3
