WITH quotes AS (
    SELECT *, least(mint_x_id, mint_y_id) AS token_a, greatest(mint_x_id, mint_y_id) AS token_b,
        if(mint_x_id < mint_y_id, price, 1 / price) AS rate
    FROM {{minute_closes}} JOIN pairs ON id = pair_id
    WHERE price > 0 AND liquidity > 0 AND mint_x_id != mint_y_id
)
SELECT token_a, token_b, minute AS time, count(*) AS pools, min(rate) AS low_rate, max(rate) AS high_rate,
    first(pair_id ORDER BY rate, pair_id) AS low_pair_id,
    first(pair_id ORDER BY rate DESC, pair_id) AS high_pair_id,
    sum(rate * liquidity) / sum(liquidity) AS weighted_rate, max(rate) / min(rate) AS spread_ratio
FROM quotes GROUP BY ALL HAVING count(*) >= 2
