-- The traits by which pools are segmented.
SELECT pair_id, avg((trade_delta > 0)::INT) AS activity,
    ln(1 + greatest(avg(liquidity), 0)) AS log_liquidity,
    ln(1 + 1440 * greatest(avg(fee_delta), 0)) AS log_fees
FROM {{poll_deltas}} GROUP BY pair_id HAVING count(*) >= 5
