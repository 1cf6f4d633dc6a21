WITH records AS (
    SELECT archived_at, unnest(elements) AS element, [
        'address', 'name', 'mint_x', 'mint_y', 'reserve_x', 'reserve_y', 'reward_mint_x', 'reward_mint_y',
        'launchpad', 'base_fee_percentage', 'max_fee_percentage', 'protocol_fee_percentage', 'liquidity',
        'cumulative_trade_volume', 'cumulative_fee_volume', 'current_price', 'apr', 'apy', 'farm_apr',
        'farm_apy', 'fees_24h', 'today_fees', 'trade_volume_24h', 'bin_step', 'reserve_x_amount',
        'reserve_y_amount', 'hide', 'is_blacklisted', 'tags', 'volume', 'fees', 'fee_tvl_ratio'
    ] AS declared
    FROM {{line_arrays}}
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(element) || declared)) AS field
    FROM records WHERE json_type(element) = 'OBJECT'
)
SELECT archived_at::DATE AS day, field,
    CASE coalesce(json_type(element, '/' || field), 'MISSING')
        WHEN 'MISSING' THEN 'missing' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
    END AS json_type,
    count(*) AS records, min(archived_at) AS first_seen, max(archived_at) AS last_seen,
    list_contains(declared, field) AS is_declared
FROM fields GROUP BY ALL
