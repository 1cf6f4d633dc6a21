SELECT pair_id, created_at, snapshot_id, price, liquidity, cumulative_trade_volume,
    filled AS cumulative_fee_volume
FROM {{filled_history}}
