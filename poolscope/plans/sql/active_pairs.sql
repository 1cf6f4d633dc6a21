SELECT snapshot_id, page, pos, fetched_at, address, name, mint_x, mint_y, bin_step, base_fee_percentage,
    hide, is_blacklisted, current_price, liquidity, cumulative_trade_volume, cumulative_fee_volume,
    volume.hour_24 AS volume_hour_24
FROM {{listed_numbers}}
WHERE volume.hour_24 > 0
