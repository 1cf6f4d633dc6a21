-- Each poll's first usable record of every address.
SELECT snapshot_id, created_at, address, struct_pack(name, base_fee_percentage, hide, is_blacklisted) AS seen
FROM {{listed_numbers}} JOIN {{poll_times}} USING (snapshot_id)
WHERE COLUMNS('address|name|base_fee_percentage|hide|is_blacklisted') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_id, address ORDER BY page, pos) = 1
