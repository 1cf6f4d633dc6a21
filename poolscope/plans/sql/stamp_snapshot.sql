SELECT snapshot_id, page, pos, created_at, records.* EXCLUDE (snapshot_id, page, pos, fetched_at)
FROM {{first_per_address}} AS records JOIN {{poll_times}} USING (snapshot_id)
