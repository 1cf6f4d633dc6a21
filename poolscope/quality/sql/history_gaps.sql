SELECT pair_id,
    lag(minute) OVER (PARTITION BY pair_id ORDER BY n) + INTERVAL 1 MINUTE AS gap_start,
    minute - INTERVAL 1 MINUTE AS gap_end,
    date_diff('minute', gap_start, minute) AS missing_minutes,
    trade_delta AS trade_volume
FROM {{poll_deltas}}
QUALIFY missing_minutes > 0
