SELECT created_at, pairs.id AS pair_id, current_price AS price, liquidity, cumulative_trade_volume,
    cumulative_fee_volume, snapshot_id, address
FROM {{stamp_snapshot}} LEFT JOIN pairs ON pair_address = address
