WITH closes AS {{minute_closes}},
grid AS (
    SELECT pair_id, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS time
    FROM closes GROUP BY pair_id
)
SELECT grid.*, last_value(COLUMNS('price|liquidity|cumulative') IGNORE NULLS) OVER series,
    coalesce(polls, 0) AS polls, date_diff('minute', max(minute) OVER series, time) AS minutes_since_poll
FROM grid LEFT JOIN closes ON closes.pair_id = grid.pair_id AND minute = time
WINDOW series AS (PARTITION BY grid.pair_id ORDER BY time)
QUALIFY time >= max(time) OVER () - INTERVAL 24 HOURS
