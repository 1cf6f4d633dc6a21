SELECT pair_id, snapshot_id, minute AS time, filled AS filled_fee_counter,
    cumulative_trade_volume - lag(cumulative_trade_volume) OVER series AS trade_volume,
    filled - lag(filled) OVER series AS fee_volume
FROM {{filled_history}}
WINDOW series AS (PARTITION BY pair_id ORDER BY n)
