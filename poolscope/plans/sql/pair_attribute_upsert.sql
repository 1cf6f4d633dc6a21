WITH latest AS (
    SELECT address AS pair_address, last(seen ORDER BY created_at, snapshot_id) AS seen
    FROM {{attribute_sightings}} GROUP BY ALL
), first_seen AS (
    SELECT pair_address, id, struct_pack(name, base_fee_percentage, hide, is_blacklisted) AS kept FROM pairs
)
SELECT pair_address, id AS pair_id, unnest(coalesce(seen, kept)),
    CASE WHEN id IS NULL THEN 'inserted' WHEN seen != kept THEN 'updated' ELSE 'unchanged' END AS action
FROM latest FULL JOIN first_seen USING (pair_address)
