WITH peaks AS (
    SELECT *, max(price) OVER series AS top_price, max(liquidity) OVER series AS top_liquidity
    FROM {{poll_deltas}}
    WINDOW series AS (PARTITION BY pair_id ORDER BY n)
), falls AS (
    SELECT pair_id,
        max(if(top_price > 0, (top_price - price) / top_price, NULL)) AS price_drawdown,
        max(if(top_liquidity > 0, (top_liquidity - liquidity) / top_liquidity, NULL)) AS liquidity_drawdown
    FROM peaks GROUP BY ALL
)
SELECT pair_id, count(change) AS return_count, sqrt(1440 * avg(change * change)) AS daily_volatility,
    price_drawdown, liquidity_drawdown
FROM falls LEFT JOIN {{minute_returns}} USING (pair_id)
GROUP BY ALL
