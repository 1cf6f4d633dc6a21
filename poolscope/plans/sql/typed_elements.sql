-- The typed records of `arrays`, which the outer statement defines with an `origin` and its JSON `elements`.
WITH fields AS (
    SELECT origin, pos,
        unnest(json_transform(element, '{
            "address": "JSON", "name": "JSON", "mint_x": "JSON", "mint_y": "JSON", "reserve_x": "JSON",
            "reserve_y": "JSON", "reward_mint_x": "JSON", "reward_mint_y": "JSON", "launchpad": "JSON",
            "base_fee_percentage": "TEXT", "max_fee_percentage": "TEXT", "protocol_fee_percentage": "TEXT",
            "liquidity": "TEXT", "cumulative_trade_volume": "TEXT", "cumulative_fee_volume": "TEXT",
            "current_price": "TEXT", "apr": "TEXT", "apy": "TEXT", "farm_apr": "TEXT", "farm_apy": "TEXT",
            "fees_24h": "TEXT", "today_fees": "TEXT", "trade_volume_24h": "TEXT",
            "bin_step": "TEXT", "reserve_x_amount": "TEXT", "reserve_y_amount": "TEXT",
            "hide": "JSON", "is_blacklisted": "JSON", "tags": ["JSON"]
        }')),
        element ->> '$.volume.min_30' AS volume_min_30,
        element ->> '$.volume.hour_1' AS volume_hour_1,
        element ->> '$.volume.hour_2' AS volume_hour_2,
        element ->> '$.volume.hour_4' AS volume_hour_4,
        element ->> '$.volume.hour_12' AS volume_hour_12,
        element ->> '$.volume.hour_24' AS volume_hour_24,
        element ->> '$.fees.min_30' AS fees_min_30,
        element ->> '$.fees.hour_1' AS fees_hour_1,
        element ->> '$.fees.hour_2' AS fees_hour_2,
        element ->> '$.fees.hour_4' AS fees_hour_4,
        element ->> '$.fees.hour_12' AS fees_hour_12,
        element ->> '$.fees.hour_24' AS fees_hour_24,
        element ->> '$.fee_tvl_ratio.min_30' AS fee_tvl_ratio_min_30,
        element ->> '$.fee_tvl_ratio.hour_1' AS fee_tvl_ratio_hour_1,
        element ->> '$.fee_tvl_ratio.hour_2' AS fee_tvl_ratio_hour_2,
        element ->> '$.fee_tvl_ratio.hour_4' AS fee_tvl_ratio_hour_4,
        element ->> '$.fee_tvl_ratio.hour_12' AS fee_tvl_ratio_hour_12,
        element ->> '$.fee_tvl_ratio.hour_24' AS fee_tvl_ratio_hour_24
    FROM (
        SELECT origin, unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS pos
        FROM arrays
    )
)
SELECT origin, pos,
    nullif(regexp_extract(COLUMNS('^(address|name|.*_[xy]|launchpad)$'), '^".*'), '') ->> '$',
    nullif(nullif(try_cast(regexp_extract(
        COLUMNS('percentage|liquidity|cumulative|price|ap[ry]$|24h|today|_min_|_hour_'),
        '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
    ) AS DOUBLE), 'inf'), '-inf'),
    try_cast(regexp_extract(bin_step, '^ *([+-]?\d+)(\.0*)? *$', 1) AS INT) AS bin_step,
    try_cast(regexp_extract(COLUMNS('_amount'), '^ *([+-]?\d+)(\.0*)? *$', 1) AS DECIMAL(20, 0)),
    CASE COLUMNS('hide|is_blacklisted')::TEXT WHEN 'true' THEN true WHEN 'false' THEN false END,
    list_transform(tags, lambda tag: if(json_type(tag) = 'VARCHAR', tag ->> '$', NULL)) AS tags
FROM fields
