SELECT address, snapshot_id, make_timestamp(1000000 * fetched_at) AS first_seen, name, liquidity,
    if(mint_x IS NULL, NULL, mint_x NOT IN (SELECT mint FROM tokens)) AS is_new_x,
    if(mint_y IS NULL, NULL, mint_y NOT IN (SELECT mint FROM tokens)) AS is_new_y
FROM {{active_pairs}} ANTI JOIN pairs ON pair_address = address
WHERE address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetched_at, snapshot_id, page, pos) = 1
