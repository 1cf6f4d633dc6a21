WITH records AS (
    SELECT * FROM {{first_per_address}} WHERE COLUMNS(* EXCLUDE (cumulative_fee_volume)) IS NOT NULL
), added AS (
    SELECT min(snapshot_id) AS snapshot_id, 'tokens' AS table_name
    FROM {{token_sightings}} ANTI JOIN tokens USING (mint) GROUP BY mint
    UNION ALL
    SELECT min(snapshot_id), 'pairs' FROM records ANTI JOIN pairs ON address = pair_address GROUP BY address
    UNION ALL
    SELECT snapshot_id, 'pair_history' FROM records
    LEFT JOIN pairs ON address = pair_address
    ANTI JOIN pair_history AS old ON old.snapshot_id = records.snapshot_id AND old.pair_id = pairs.id
), entries AS (
    SELECT DISTINCT snapshot_id, unnest(['tokens', 'pairs', 'pair_history']) AS table_name,
        unnest([
            (SELECT count(*) FROM tokens), (SELECT count(*) FROM pairs), (SELECT count(*) FROM pair_history)
        ]) AS given
    FROM listing_records
)
SELECT snapshot_id, table_name, count(added.table_name) AS new_rows,
    (given + sum(new_rows) OVER (PARTITION BY table_name ORDER BY snapshot_id))::BIGINT AS total_rows
FROM entries LEFT JOIN added USING (snapshot_id, table_name)
GROUP BY snapshot_id, table_name, given
