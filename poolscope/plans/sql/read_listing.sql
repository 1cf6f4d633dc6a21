SELECT snapshot_id, page, attempt, fetched_at, body FROM {{reached_pages}} WHERE NOT poll_failed
