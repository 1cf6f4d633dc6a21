SELECT pair_id, time, peak_liquidity, low_liquidity, 1 - low_liquidity / peak_liquidity AS lost_share
FROM (
    SELECT pair_id, minute AS time, min(liquidity) AS low_liquidity,
        max(max(liquidity)) OVER (
            PARTITION BY pair_id ORDER BY minute
            RANGE BETWEEN INTERVAL 5 MINUTES PRECEDING AND INTERVAL 1 MINUTE PRECEDING
        ) AS peak_liquidity
    FROM {{history_utc}} GROUP BY pair_id, minute
)
WHERE peak_liquidity > 0 AND low_liquidity <= peak_liquidity / 2
