SELECT pair_id, snapshot_id, min(created_at) OVER (PARTITION BY pair_id) AS first_at, created_at AS last_at,
    price, liquidity, cumulative_trade_volume, filled AS cumulative_fee_volume
FROM {{filled_history}}
QUALIFY n = max(n) OVER (PARTITION BY pair_id)
