SELECT pair_id, created_at, snapshot_id, price, liquidity, cumulative_trade_volume, cumulative_fee_volume,
    minute AS time
FROM {{last_day}}
