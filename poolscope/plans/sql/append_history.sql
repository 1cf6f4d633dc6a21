SELECT snapshot_id, * EXCLUDE (snapshot_id, minute, hour)
FROM {{history_utc}} SEMI JOIN listing_records USING (snapshot_id)
UNION ALL BY NAME
SELECT * FROM {{usable_history_rows}}
