WITH records AS (FROM listing_records)
SELECT snapshot_id, page, pos, name, symbol_x, symbol_y FROM {{record_symbols}}
