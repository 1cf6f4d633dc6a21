WITH listing_pages AS (SELECT snapshot_id, page, fetched_at, body FROM {{read_listing}}),
clean AS (FROM {{build_snapshot}}),
records AS (FROM clean WHERE COLUMNS(* EXCLUDE (cumulative_fee_volume)) IS NOT NULL),
events AS (
    SELECT snapshot_id, 'page' AS kind, fetched_at FROM listing_pages
    UNION ALL SELECT snapshot_id, 'request', NULL FROM source_responses
    UNION ALL SELECT snapshot_id, 'failure', NULL FROM {{reached_pages}} WHERE poll_failed
    UNION ALL SELECT snapshot_id, 'clean', NULL FROM clean
    UNION ALL SELECT snapshot_id, 'complete', NULL FROM records
    UNION ALL SELECT min(snapshot_id), 'token', NULL FROM {{token_sightings}} ANTI JOIN tokens USING (mint) GROUP BY mint
    UNION ALL SELECT min(snapshot_id), 'pair', NULL FROM records ANTI JOIN pairs ON address = pair_address GROUP BY address
    UNION ALL SELECT snapshot_id, 'history', NULL FROM records
    LEFT JOIN pairs ON address = pair_address
    ANTI JOIN pair_history AS old ON old.snapshot_id = records.snapshot_id AND old.pair_id = pairs.id
)
SELECT snapshot_id, bool_or(kind = 'failure') AS poll_failed, make_timestamp(1000000 * max(fetched_at)) AS created_at,
    count(fetched_at) AS num_pages_read,
    count(*) FILTER (kind = 'clean') AS num_pairs_with_volume,
    num_pairs_with_volume - count(*) FILTER (kind = 'complete') AS set_aside,
    count(*) FILTER (kind = 'token') AS new_tokens,
    count(*) FILTER (kind = 'pair') AS new_pairs,
    count(*) FILTER (kind = 'history') AS new_history,
    ((SELECT count(*) FROM tokens) + sum(new_tokens) OVER so_far)::BIGINT AS total_tokens,
    ((SELECT count(*) FROM pairs) + sum(new_pairs) OVER so_far)::BIGINT AS total_pairs,
    ((SELECT count(*) FROM pair_history) + sum(new_history) OVER so_far)::BIGINT AS total_history
FROM events GROUP BY snapshot_id WINDOW so_far AS (ORDER BY snapshot_id)
