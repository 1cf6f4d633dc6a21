WITH closes AS (SELECT * FROM {{poll_deltas}} QUALIFY n = max(n) OVER (PARTITION BY pair_id, hour)),
quotes AS (
    SELECT hour, pair_id, liquidity, least(mint_x_id, mint_y_id) AS low, greatest(mint_x_id, mint_y_id) AS high,
        if(mint_x_id < mint_y_id, price, 1 / price) AS rate
    FROM closes JOIN pairs ON id = pair_id
    WHERE price > 0 AND liquidity > 0 AND mint_x_id != mint_y_id
    QUALIFY row_number() OVER (PARTITION BY hour, low, high ORDER BY liquidity DESC, pair_id) = 1
)
SELECT ab.hour AS hour_start, ab.low AS token_a, ab.high AS token_b, bc.high AS token_c,
    ab.pair_id AS pair_ab, bc.pair_id AS pair_bc, ac.pair_id AS pair_ca,
    ab.rate * bc.rate / ac.rate AS cycle_rate, least(ab.liquidity, bc.liquidity, ac.liquidity) AS least_liquidity
FROM quotes AS ab
JOIN quotes AS bc ON bc.hour = ab.hour AND bc.low = ab.high
JOIN quotes AS ac ON ac.hour = ab.hour AND ac.low = ab.low AND ac.high = bc.high
