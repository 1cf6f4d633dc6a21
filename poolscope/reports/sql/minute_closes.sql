-- Each pair's last values in every minute in which it was polled.
SELECT pair_id, minute, count(*) AS polls, bool_or(trade_delta > 0) AS traded, sum(fee_delta) AS fees,
    arg_max(COLUMNS('price|liquidity|cumulative'), n)
FROM {{poll_deltas}} GROUP BY pair_id, minute
