WITH counted AS (
    SELECT * FROM (SELECT DISTINCT * FROM source_responses WHERE attempt BETWEEN 1 AND 10)
    QUALIFY attempt <= min(if(status BETWEEN 200 AND 299, attempt, 10)) OVER (PARTITION BY snapshot_id, page)
), timed AS (
    SELECT *, sum(elapsed_ms) OVER of_page + 500 * (2 ** (count(*) OVER of_page - 1) - 1) AS page_ms
    FROM counted
    WINDOW of_page AS (PARTITION BY snapshot_id, page)
)
SELECT snapshot_id, count(DISTINCT page) AS pages, count(*) AS attempts,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL) AS unanswered,
    count(*) FILTER (status != 429 AND status NOT BETWEEN 200 AND 299) AS other_failures,
    pages - count(*) FILTER (status BETWEEN 200 AND 299) AS exhausted_pages,
    max(page_ms)::BIGINT AS slowest_page_ms
FROM timed GROUP BY snapshot_id
