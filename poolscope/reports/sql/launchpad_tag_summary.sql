WITH pools AS (
    SELECT *, list_distinct(list_transform(tags, lambda tag: nullif(lower(trim(tag, ' ')), ''))) AS labels
    FROM {{listed_numbers}} WHERE address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY snapshot_id DESC, page, pos) = 1
)
SELECT coalesce(lower(trim(launchpad, ' ')), '') AS launchpad, tag, count(*) AS pools,
    count(*) FILTER (volume.hour_24 > 0) AS active_pools, count(*) FILTER (is_blacklisted) AS blacklisted_pools,
    coalesce(sum(liquidity), 0) AS liquidity, coalesce(sum(fees_24h), 0) AS fees_24h
FROM (SELECT *, unnest(if(len(labels) > 0, labels, [''])) AS tag FROM pools)
GROUP BY ALL
