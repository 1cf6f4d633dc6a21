WITH records AS (
    SELECT * FROM {{build_snapshot}} WHERE COLUMNS(* EXCLUDE (cumulative_fee_volume)) IS NOT NULL
), loaded_tokens AS {{tokens_after_load}},
loaded_pairs AS {{pairs_after_load}},
polled AS (
    SELECT DISTINCT * EXCLUDE (minute, hour), false AS is_new
    FROM {{history_utc}} SEMI JOIN listing_pages USING (snapshot_id)
    UNION ALL
    SELECT created_at, id, current_price, liquidity, cumulative_trade_volume, cumulative_fee_volume,
        snapshot_id, true
    FROM records
    JOIN loaded_pairs ON pair_address = address
    ANTI JOIN pair_history AS old ON old.snapshot_id = records.snapshot_id AND old.pair_id = id
)
SELECT snapshot_id, pair_id, created_at, pair_address, name,
    mint_x_id, x.symbol AS symbol_x, mint_y_id, y.symbol AS symbol_y,
    price, liquidity, cumulative_trade_volume, cumulative_fee_volume, polled.is_new
FROM polled
LEFT JOIN loaded_pairs AS pair ON pair.id = pair_id
LEFT JOIN loaded_tokens AS x ON x.id = mint_x_id
LEFT JOIN loaded_tokens AS y ON y.id = mint_y_id
