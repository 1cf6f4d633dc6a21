WITH kept AS {{last_day}},
latest AS (
    SELECT * FROM {{window_metrics}}
    QUALIFY n = max(n) OVER (PARTITION BY pair_id) AND minute >= max(minute) OVER () - INTERVAL 1 MINUTE
)
SELECT window_label, pair_id,
    (row_number() OVER (PARTITION BY window_label ORDER BY adjusted_yield DESC, pair_id))::INT AS yield_rank,
    pair_address, name, bin_step, base_fee_percentage,
    activity AS pct_minutes_with_volume, mean AS mean_liquidity, fees, fee_yield, adjusted_yield
FROM latest JOIN pairs ON id = pair_id
WHERE NOT hide AND NOT is_blacklisted AND adjusted_yield > 0 AND isfinite(adjusted_yield)
