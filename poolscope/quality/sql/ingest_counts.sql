SELECT snapshot_id, created_at,
    count(DISTINCT page) AS num_pages_read,
    count(*) FILTER (elements IS NULL) AS num_unreadable_pages,
    count(pos) AS num_records,
    count(*) FILTER (volume_hour_24 > 0) AS num_active_records,
    count(DISTINCT [address]) FILTER (volume_hour_24 > 0) AS num_pairs_with_volume
FROM {{page_arrays}} LEFT JOIN {{parse_pages}} USING (snapshot_id, page)
GROUP BY ALL
