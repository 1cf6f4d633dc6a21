-- Distinct pages with their poll's time, the elements of `pairs` (null if unreadable) and a whole `total`.
SELECT * EXCLUDE (document),
    make_timestamp(1000000 * max(fetched_at) OVER (PARTITION BY snapshot_id)) AS created_at,
    if(json_type(document, '$.pairs') = 'ARRAY', json_extract(document, '$.pairs[*]'), NULL) AS elements,
    if(try_cast(document ->> '$.total' AS DOUBLE) % 1 = 0, try_cast(document ->> '$.total' AS BIGINT), NULL)
        AS total
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS document FROM listing_pages)
