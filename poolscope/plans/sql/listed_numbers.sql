-- The listing records with their number texts read.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, 'percentage|liquidity|cumulative')),
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS('percentage|liquidity|cumulative'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE), 'inf'), '-inf')
FROM listing_records
