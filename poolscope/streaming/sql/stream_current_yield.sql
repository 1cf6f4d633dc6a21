WITH polls AS (SELECT DISTINCT * FROM pair_history),
kept AS (WITH pair_history AS (FROM polls) SELECT * FROM {{filled_history}})
SELECT pair_id, w AS window_rows, created_at AS last_at, activity AS pct_with_volume, mean AS mean_liquidity,
    fees, fee_yield, adjusted_yield
FROM {{window_metrics}}
WHERE w <= 60
QUALIFY n = max(n) OVER (PARTITION BY pair_id)
