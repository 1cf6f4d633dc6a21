WITH records AS (
    SELECT snapshot_id, page // 30 AS wave, count(*) FILTER (volume_hour_24 > 0) AS active,
        last(volume_hour_24 ORDER BY page, pos) AS last_volume
    FROM {{parse_pages}} GROUP BY ALL
), pages AS (
    SELECT snapshot_id, page // 30 AS wave, count(*) AS pages, min(len(elements)) AS shortest
    FROM {{page_arrays}} GROUP BY ALL
), waves AS (
    SELECT *, min(wave) FILTER (last_volume = 0 OR shortest = 0) OVER (PARTITION BY snapshot_id) AS stop_wave
    FROM pages LEFT JOIN records USING (snapshot_id, wave)
)
SELECT snapshot_id, stop_wave,
    sum(if(wave > stop_wave, 0, pages))::BIGINT AS pages_kept,
    sum(if(wave > stop_wave, pages, 0))::BIGINT AS pages_cut,
    coalesce(sum(if(wave > stop_wave, 0, active)), 0)::BIGINT AS active_kept,
    sum(if(wave > stop_wave, active, 0))::BIGINT AS active_cut
FROM waves GROUP BY ALL
