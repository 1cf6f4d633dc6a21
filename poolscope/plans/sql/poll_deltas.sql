-- Distinct polls, with each counter's rise since its previous known value.
SELECT *,
    row_number() OVER series AS n,
    coalesce(cumulative_trade_volume - lag(cumulative_trade_volume) OVER series, 0) AS trade_delta,
    coalesce(cumulative_fee_volume - lag(cumulative_fee_volume IGNORE NULLS) OVER series, 0) AS fee_delta
FROM (SELECT DISTINCT * FROM {{history_utc}})
WINDOW series AS (PARTITION BY pair_id ORDER BY created_at, snapshot_id)
