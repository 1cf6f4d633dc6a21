WITH polls AS (SELECT *, n = max(n) OVER (PARTITION BY pair_id) AS is_last FROM {{poll_deltas}}),
trades AS (
    SELECT *, n - row_number() OVER (PARTITION BY pair_id ORDER BY n) AS run FROM polls WHERE trade_delta > 0
)
SELECT pair_id, arg_min(snapshot_id, n) AS first_snapshot_id, min(created_at) AS started_at,
    max(created_at) AS ended_at, count(*) AS polls, sum(trade_delta) AS trade_volume,
    sum(fee_delta) AS fee_volume, bool_or(is_last) AS is_open
FROM trades GROUP BY pair_id, run HAVING count(*) >= 5
