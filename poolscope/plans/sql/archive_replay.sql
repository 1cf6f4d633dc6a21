WITH arrays AS (
    SELECT elements, struct_pack(
        snapshot_id := dense_rank() OVER (ORDER BY archived_at, file_name),
        page := line_no, file := file_name, created_at := archived_at
    ) AS origin
    FROM {{line_arrays}}
), clean AS (
    SELECT origin.*, pos, address, name, mint_x, mint_y, bin_step, base_fee_percentage, hide, is_blacklisted,
        current_price, liquidity, cumulative_trade_volume, cumulative_fee_volume
    FROM {{typed_elements}}
    WHERE volume_hour_24 > 0
    QUALIFY row_number() OVER (PARTITION BY origin.snapshot_id, address ORDER BY origin.page, pos) = 1
), records AS (SELECT * FROM clean WHERE COLUMNS(* EXCLUDE (cumulative_fee_volume)) IS NOT NULL),
first_pairs AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY address ORDER BY snapshot_id, page, pos) = 1
), first_tokens AS (
    SELECT * FROM {{token_sightings}}
    QUALIFY row_number() OVER (PARTITION BY mint ORDER BY snapshot_id, side, page, pos) = 1
)
SELECT r.file AS file_name, r.created_at, address AS pair_address, p.name, p.bin_step, p.base_fee_percentage,
    p.hide, p.is_blacklisted, p.mint_x, x.symbol AS symbol_x, p.mint_y, y.symbol AS symbol_y,
    r.current_price AS price, r.liquidity, r.cumulative_trade_volume, r.cumulative_fee_volume
FROM records AS r
JOIN first_pairs AS p USING (address)
JOIN first_tokens AS x ON x.mint = p.mint_x
JOIN first_tokens AS y ON y.mint = p.mint_y
