SELECT created_at::DATE AS day, pair_id, count(*) AS rows_before, count(DISTINCT snapshot_id) AS rows_after,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM {{history_utc}} GROUP BY ALL
