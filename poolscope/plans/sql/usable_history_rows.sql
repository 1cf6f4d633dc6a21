-- The history rows of the listing records that have all required values.
SELECT * EXCLUDE (address) FROM {{history_rows}} WHERE COLUMNS(* EXCLUDE (cumulative_fee_volume)) IS NOT NULL
