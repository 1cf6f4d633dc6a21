WITH polls AS (
    SELECT *, lag(cumulative_trade_volume) OVER series AS trade_before,
        count(cumulative_fee_volume) OVER series AS known_fees
    FROM {{poll_deltas}}
    WINDOW series AS (PARTITION BY pair_id ORDER BY n)
), runs AS (
    SELECT *, count(*) FILTER (cumulative_fee_volume IS NULL) OVER (PARTITION BY pair_id, known_fees) AS run
    FROM polls
)
SELECT pair_id, count(*) AS polls,
    count(*) FILTER (trade_delta > 0) AS trade_rises,
    count(*) FILTER (trade_delta < 0) AS trade_falls,
    -min(trade_delta) FILTER (trade_delta < 0) AS largest_trade_fall,
    count(*) FILTER (trade_delta > 0 AND cumulative_trade_volume::FLOAT = trade_before::FLOAT)
        AS rises_lost_in_32_bits,
    count(*) FILTER (fee_delta < 0) AS fee_falls,
    count(*) - count(cumulative_fee_volume) AS null_fees,
    max(run) AS longest_null_run
FROM runs GROUP BY ALL
