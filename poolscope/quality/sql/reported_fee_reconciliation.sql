WITH checks AS (
    SELECT snapshot_id, id AS pair_id, make_timestamp(1000000 * fetched_at) AS checked_at,
        fees.hour_1 AS reported_fees
    FROM listing_records JOIN pairs ON pair_address = address
    WHERE volume.hour_24 > 0
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, address ORDER BY page, pos) = 1
), readings AS (
    SELECT pair_id, created_at, arg_max(cumulative_fee_volume, snapshot_id) AS counter
    FROM {{history_utc}} WHERE cumulative_fee_volume IS NOT NULL GROUP BY ALL
)
SELECT checks.*, late.counter - early.counter AS stored_fees,
    stored_fees / nullif(reported_fees, 0) AS fee_ratio,
    date_diff('second', late.created_at, checked_at) AS reading_age_seconds
FROM checks
ASOF LEFT JOIN readings AS late ON late.pair_id = checks.pair_id AND late.created_at <= checked_at
ASOF LEFT JOIN readings AS early
    ON early.pair_id = checks.pair_id AND early.created_at <= checked_at - INTERVAL 1 HOUR
