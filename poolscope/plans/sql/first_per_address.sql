SELECT * EXCLUDE (volume_hour_24) FROM {{active_pairs}}
QUALIFY row_number() OVER (PARTITION BY snapshot_id, address ORDER BY page, pos) = 1
