WITH records AS {{first_per_address}}
SELECT * FROM {{pairs_after_load}}
