WITH records AS (
    SELECT snapshot_id, page, address, count(*) OVER (PARTITION BY snapshot_id, address) AS listings,
        volume_hour_24 > lag(volume_hour_24 IGNORE NULLS) OVER in_poll AS breaks
    FROM {{parse_pages}}
    WINDOW in_poll AS (PARTITION BY snapshot_id ORDER BY page, pos)
)
SELECT snapshot_id,
    max(page)::BIGINT + 1 - count(DISTINCT page) FILTER (elements IS NOT NULL) AS lost_pages,
    min(total) FILTER (elements IS NOT NULL) AS min_total,
    max(total) FILTER (elements IS NOT NULL) AS max_total,
    count(DISTINCT address) AS addresses,
    count(DISTINCT address) FILTER (listings > 1) AS repeated_addresses,
    count(*) FILTER (breaks) AS order_breaks
FROM {{page_arrays}} LEFT JOIN records USING (snapshot_id, page)
GROUP BY ALL
