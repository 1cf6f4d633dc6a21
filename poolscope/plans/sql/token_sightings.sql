-- Both sides of `records`.
SELECT snapshot_id, unnest([0, 1]) AS side, page, pos,
    unnest([mint_x, mint_y]) AS mint, unnest([symbol_x, symbol_y]) AS symbol
FROM {{record_symbols}}
