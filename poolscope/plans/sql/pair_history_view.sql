SELECT created_at, pair_address, name, bin_step, base_fee_percentage, hide, is_blacklisted,
    mint_x, symbol_x, mint_y, symbol_y, price, liquidity, cumulative_trade_volume, cumulative_fee_volume
FROM {{history_utc}}
JOIN pairs AS pair(pair_id) USING (pair_id)
JOIN tokens AS x(mint_x_id, mint_x, symbol_x) USING (mint_x_id)
JOIN tokens AS y(mint_y_id, mint_y, symbol_y) USING (mint_y_id)
