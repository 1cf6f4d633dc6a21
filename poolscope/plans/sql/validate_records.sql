WITH pages AS {{page_arrays}},
elements AS (
    SELECT snapshot_id, page, unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS pos
    FROM pages
), declared AS (
    SELECT kind, unnest(fields) AS field FROM (VALUES
        ('text', ['address', 'name', 'mint_x', 'mint_y', 'reserve_x', 'reserve_y', 'reward_mint_x',
                  'reward_mint_y', 'launchpad', 'base_fee_percentage', 'max_fee_percentage',
                  'protocol_fee_percentage', 'liquidity', 'cumulative_trade_volume', 'cumulative_fee_volume']),
        ('number', ['current_price', 'apr', 'apy', 'farm_apr', 'farm_apy', 'fees_24h', 'today_fees',
                    'trade_volume_24h']),
        ('whole', ['bin_step', 'reserve_x_amount', 'reserve_y_amount']),
        ('flag', ['hide', 'is_blacklisted']),
        ('list', ['tags']),
        ('statistics', ['volume', 'fees', 'fee_tvl_ratio'])
    ) AS kinds(kind, fields)
), checked AS (
    SELECT snapshot_id, page, pos, json_type(element) = 'OBJECT' AS is_object,
        json_extract(element, '$.' || field) AS value,
        CASE kind
            WHEN 'text' THEN json_type(value) = 'VARCHAR'
            WHEN 'flag' THEN json_type(value) = 'BOOLEAN'
            WHEN 'number' THEN isfinite(try_cast(value ->> '$' AS DOUBLE))
            WHEN 'whole' THEN try_cast(value ->> '$' AS DOUBLE) % 1 = 0
            WHEN 'list' THEN json_type(value) = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(value, '$[*]'))
            ELSE 6 = len(list_filter(
                value ->> ['$.min_30', '$.hour_1', '$.hour_2', '$.hour_4', '$.hour_12', '$.hour_24'],
                lambda number: isfinite(try_cast(number AS DOUBLE))
            ))
        END AS fits,
        CASE
            WHEN json_type(element, '$.' || field) IS NULL THEN 'missing:'
            WHEN json_type(element, '$.' || field) = 'NULL' THEN if(field = 'launchpad', NULL, 'null:')
            WHEN fits IS NOT TRUE THEN 'type:'
        END || field AS reason
    FROM (SELECT *, unnest((SELECT list(declared) FROM declared), recursive := true) FROM elements)
), verdicts AS (
    SELECT snapshot_id, page, pos,
        if(bool_and(is_object), list_sort(list_distinct(list(reason))), ['bad_record']) AS reasons
    FROM checked GROUP BY ALL
    UNION ALL
    SELECT snapshot_id, page, -1, ['bad_page'] FROM pages WHERE elements IS NULL OR total IS NULL
)
SELECT snapshot_id, page, pos, len(reasons) = 0 AS is_valid, reasons FROM verdicts
