WITH days AS (
    SELECT pair_id, created_at::DATE AS day, arg_max(liquidity, n) AS closing,
        sum(trade_delta) AS trades, sum(fee_delta) AS fees
    FROM {{poll_deltas}} GROUP BY ALL
), holdings AS (SELECT id AS pair_id, mint_x_id AS token_id FROM pairs UNION SELECT id, mint_y_id FROM pairs)
SELECT token_id, day, mint, symbol, count(*) AS pools, sum(closing) AS liquidity, sum(trades) AS trade_volume,
    sum(fees) AS fee_volume, first(pair_id ORDER BY closing DESC, pair_id) AS deepest_pair_id
FROM days JOIN holdings USING (pair_id) JOIN tokens ON id = token_id
GROUP BY ALL
