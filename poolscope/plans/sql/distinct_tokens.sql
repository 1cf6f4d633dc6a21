SELECT * FROM {{stack_token_sides}}
QUALIFY row_number() OVER (PARTITION BY mint, symbol ORDER BY snapshot_id, side, page, pos) = 1
