WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY pair_id ORDER BY n) AS gap FROM {{poll_deltas}}
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECONDS) OVER (PARTITION BY pair_id ORDER BY n) AS spell
    FROM gaps
)
SELECT pair_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS polls,
    min(liquidity) AS min_liquidity, max(liquidity) AS max_liquidity
FROM numbered GROUP BY pair_id, spell
