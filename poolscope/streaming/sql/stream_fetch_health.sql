SELECT make_timestamp(60000000 * (fetched_at // 60 - minutes_back)) AS window_start, count(*) AS attempts,
    count(*) FILTER (status BETWEEN 200 AND 299) AS successes, count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL) AS unanswered,
    avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM (SELECT DISTINCT * EXCLUDE (body), unnest(range(5)) AS minutes_back FROM source_responses)
GROUP BY ALL
