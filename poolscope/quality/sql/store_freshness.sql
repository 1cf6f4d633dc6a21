WITH times AS (
    SELECT 'pages' AS dataset, created_at AS time, true AS is_old FROM {{page_arrays}}
    UNION ALL SELECT 'archive', strptime(stamp, '%Y_%m_%dT%H_%M:00'), false FROM {{archive_write}}
    UNION ALL SELECT 'pair_history', created_at, true FROM {{history_utc}}
    UNION ALL SELECT 'pair_history', created_at, false FROM {{refresh_store}} WHERE is_new
    UNION ALL SELECT 'analysis', time, false FROM {{refresh_and_analyse}}
), reports AS (
    SELECT stage, unnest(['pages', 'archive', 'pair_history', 'analysis']) AS dataset
    FROM (SELECT unnest(['before', 'after']) AS stage)
), sizes AS (
    SELECT stage, reports.dataset, count(time) AS row_count, max(time) AS latest
    FROM reports LEFT JOIN times ON times.dataset = reports.dataset AND (is_old OR stage = 'after') GROUP BY ALL
)
SELECT *, date_diff('second', latest, max(latest) FILTER (dataset = 'pages') OVER ()) AS lag_seconds,
    coalesce(lag_seconds > 60, true) AS is_stale
FROM sizes
