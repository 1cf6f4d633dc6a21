-- The pair table once `records` have been loaded.
WITH all_tokens AS {{tokens_after_load}}
SELECT *, false AS is_new FROM pairs
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM pairs) + row_number() OVER (ORDER BY snapshot_id, page, pos),
    address, name, x.id, y.id, bin_step, base_fee_percentage, hide, is_blacklisted, true
FROM (
    SELECT * FROM records
    WHERE COLUMNS('address|name|mint_.|bin_step|base_fee_percentage|hide|is_blacklisted') IS NOT NULL
        AND address NOT IN (SELECT pair_address FROM pairs)
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY snapshot_id, page, pos) = 1
)
JOIN all_tokens AS x ON x.mint = mint_x
JOIN all_tokens AS y ON y.mint = mint_y
