WITH taken AS (
    SELECT * FROM {{listed_numbers}} JOIN {{poll_times}} USING (snapshot_id)
    WHERE address IS NOT NULL AND reserve_x_amount IS NOT NULL AND reserve_y_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, address ORDER BY page, pos) = 1
), changes AS (
    SELECT address, snapshot_id, created_at, lag(created_at) OVER along AS previous_at,
        reserve_x_amount - lag(reserve_x_amount) OVER along AS x_change,
        reserve_y_amount - lag(reserve_y_amount) OVER along AS y_change,
        liquidity - lag(liquidity) OVER along AS liquidity_change
    FROM taken WINDOW along AS (PARTITION BY address ORDER BY created_at, snapshot_id)
)
SELECT *, ['price_only', 'deposit', 'withdrawal', 'swap'][
    1 + (x_change > 0 OR y_change > 0)::INT + 2 * (x_change < 0 OR y_change < 0)::INT
] AS kind
FROM changes WHERE previous_at IS NOT NULL
