WITH ranked AS (
    SELECT hour_start, pair_id, fee_yield,
        (row_number() OVER (PARTITION BY hour_start ORDER BY fee_yield DESC, pair_id))::INT AS place
    FROM {{hourly_pair_bars}} WHERE fee_volume > 0 AND mean_liquidity > 0
), leaders AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY pair_id ORDER BY hour_start)) AS run
    FROM ranked WHERE place <= 10
)
SELECT leaders.hour_start, leaders.place, leaders.pair_id, leaders.fee_yield, before.place AS previous_place,
    (row_number() OVER (PARTITION BY leaders.pair_id, run ORDER BY leaders.hour_start))::INT AS hours_in_top
FROM leaders
LEFT JOIN ranked AS before
    ON before.pair_id = leaders.pair_id AND before.hour_start = leaders.hour_start - INTERVAL 1 HOUR
