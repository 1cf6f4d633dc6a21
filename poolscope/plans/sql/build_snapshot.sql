SELECT snapshot_id, page, pos, created_at, address, name, mint_x, mint_y, bin_step, base_fee_percentage,
    hide, is_blacklisted, current_price, liquidity, cumulative_trade_volume, cumulative_fee_volume
FROM {{parse_pages}} JOIN {{page_arrays}} USING (snapshot_id, page)
WHERE volume_hour_24 > 0
QUALIFY row_number() OVER (PARTITION BY snapshot_id, address ORDER BY page, pos) = 1
