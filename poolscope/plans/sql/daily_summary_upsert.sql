WITH merged AS (
    SELECT * EXCLUDE (minute, hour), false AS is_new FROM {{history_utc}}
    UNION ALL
    SELECT *, true FROM {{usable_history_rows}} ANTI JOIN pair_history USING (snapshot_id, pair_id)
)
SELECT pair_id, created_at::DATE AS day, count(*) AS polls, count(*) FILTER (is_new) AS new_polls,
    arg_max(price, n) AS close_price, arg_max(liquidity, n) AS close_liquidity,
    avg(liquidity) AS mean_liquidity, sum(trade_delta) AS trade_volume, sum(fee_delta) AS fee_volume
FROM (WITH pair_history AS (FROM merged) SELECT * FROM {{poll_deltas}})
GROUP BY ALL
