-- Every history row, copies included, with its number in the pair's series and its filled fee counter.
SELECT *, last_value(cumulative_fee_volume IGNORE NULLS) OVER (PARTITION BY pair_id ORDER BY n) AS filled
FROM (
    SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY created_at, snapshot_id) AS n
    FROM {{history_utc}}
)
