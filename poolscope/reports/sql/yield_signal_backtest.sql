WITH hours AS (
    SELECT pair_id, hour, 2400 * sum(fee_delta) / avg(liquidity) AS plain,
        2400 * sum(fee_delta) / (avg(liquidity) + stddev_samp(liquidity)) AS adjusted
    FROM {{poll_deltas}} GROUP BY ALL HAVING count(*) >= 2 AND avg(liquidity) > 0
), signals AS (
    SELECT hours.pair_id, hours.hour, later.plain AS next_yield,
        unnest(['plain', 'adjusted']) AS signal, unnest([hours.plain, hours.adjusted]) AS strength
    FROM hours JOIN hours AS later ON later.pair_id = hours.pair_id AND later.hour = hours.hour + INTERVAL 1 HOUR
), quintiles AS (
    SELECT *, 5 * (row_number() OVER (PARTITION BY signal, hour ORDER BY strength, pair_id) - 1)
        // count(*) OVER (PARTITION BY signal, hour) + 1 AS fifth
    FROM signals
)
SELECT signal, fifth::INT AS quintile, count(*) AS pair_hours,
    median(strength) AS median_signal, median(next_yield) AS median_next_yield
FROM quintiles GROUP BY ALL
