SELECT *, date_diff('second', latest, max(latest) OVER ()) AS lag_seconds,
    coalesce(lag_seconds > 60, true) AS is_stale
FROM (
    SELECT 'listing_pages' AS dataset, max(created_at) AS latest FROM {{page_arrays}}
    UNION ALL SELECT 'listing_records', max(created_at) FROM {{poll_times}}
    UNION ALL SELECT 'archive_lines', max(archived_at) FROM {{line_arrays}}
    UNION ALL SELECT 'pair_history', max(created_at) FROM {{history_utc}}
)
