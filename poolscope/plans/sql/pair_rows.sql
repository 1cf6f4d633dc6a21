SELECT snapshot_id, address AS pair_address, name, x.id AS mint_x_id, y.id AS mint_y_id,
    bin_step, base_fee_percentage, hide, is_blacklisted
FROM {{first_per_address}}
LEFT JOIN tokens AS x ON x.mint = mint_x
LEFT JOIN tokens AS y ON y.mint = mint_y
