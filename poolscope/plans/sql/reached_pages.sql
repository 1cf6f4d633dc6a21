-- The recorded pages of the waves that each poll reaches, with their first success and its number of records.
WITH taken AS (
    SELECT *, if(json_valid(body), body, NULL) AS document FROM source_responses
    WHERE status BETWEEN 200 AND 299 AND attempt BETWEEN 1 AND 10
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, page ORDER BY attempt) = 1
), pages AS (
    SELECT *, page // 30 AS wave,
        if(json_type(document, '$.pairs') = 'ARRAY', json_array_length(document, '$.pairs'), NULL) AS records,
        try_cast(document ->> '$.pairs[#-1].volume.hour_24' AS DOUBLE) AS last_volume
    FROM (SELECT DISTINCT snapshot_id, page FROM source_responses) LEFT JOIN taken USING (snapshot_id, page)
), waves AS (
    SELECT snapshot_id, wave, bool_or(records IS NULL) AS fails,
        count(records) = 30 AND min(records) > 0 AND last(last_volume ORDER BY page) IS DISTINCT FROM 0 AS goes_on
    FROM pages GROUP BY ALL
), reached AS (
    SELECT * FROM waves
    QUALIFY wave = count(*) FILTER (goes_on) OVER (
        PARTITION BY snapshot_id ORDER BY wave ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT snapshot_id, page, attempt, fetched_at, body, records, bool_or(fails) OVER (PARTITION BY snapshot_id) AS poll_failed
FROM pages JOIN reached USING (snapshot_id, wave)
