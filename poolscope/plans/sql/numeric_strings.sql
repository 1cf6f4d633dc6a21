SELECT snapshot_id, page, pos, fetched_at, COLUMNS('percentage|liquidity|cumulative') FROM {{listed_numbers}}
