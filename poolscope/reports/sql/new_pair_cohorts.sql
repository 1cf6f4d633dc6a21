WITH hours AS (
    SELECT pair_id, hour, min(hour) OVER (PARTITION BY pair_id) AS cohort_hour,
        bool_or(trade_delta > 0) AS traded, arg_max(liquidity, n) AS closing, sum(fee_delta) AS fees
    FROM {{poll_deltas}} GROUP BY pair_id, hour
), sizes AS (SELECT cohort_hour, count(DISTINCT pair_id) AS cohort_pairs FROM hours GROUP BY ALL)
SELECT cohort_hour, date_diff('hour', cohort_hour, hour)::INT AS age_hours, cohort_pairs,
    count(*) AS listed_pairs, count(*) FILTER (traded) AS trading_pairs,
    sum(closing) AS liquidity, sum(fees) AS fee_volume
FROM hours JOIN sizes USING (cohort_hour) GROUP BY ALL
