SELECT DISTINCT snapshot_id, page, made.attempt, made.fetched_at, elapsed_ms, status,
    CASE
        WHEN status IS NULL THEN 'unanswered'
        WHEN status = 429 THEN 'throttled'
        WHEN status // 100 != 2 THEN 'http_error'
        WHEN records IS NULL THEN 'unreadable'
        ELSE 'ok'
    END AS outcome,
    if(outcome NOT IN ('ok', 'unreadable') AND made.attempt < 10, 500::BIGINT << (made.attempt - 1), NULL) AS wait_ms,
    poll_failed
FROM source_responses AS made JOIN {{reached_pages}} AS taken USING (snapshot_id, page)
WHERE made.attempt BETWEEN 1 AND coalesce(taken.attempt, 10)
