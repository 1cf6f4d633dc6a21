-- The time of each poll of the listing records.
SELECT snapshot_id, make_timestamp(1000000 * max(fetched_at)) AS created_at FROM listing_records GROUP BY ALL
