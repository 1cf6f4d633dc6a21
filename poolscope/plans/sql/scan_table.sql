SELECT * EXCLUDE (minute, hour), created_at::DATE AS day FROM {{history_utc}}
