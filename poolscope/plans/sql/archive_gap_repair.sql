WITH archived AS (
    SELECT pair_address, created_at AS time, price, liquidity, cumulative_trade_volume, cumulative_fee_volume,
        [price, liquidity, cumulative_trade_volume, cumulative_fee_volume] AS measures
    FROM {{archive_replay}}
    QUALIFY row_number() OVER (PARTITION BY pair_address, created_at ORDER BY file_name) = 1
), polls AS (
    SELECT DISTINCT pair_address, minute AS time, pair_id, snapshot_id,
        [price, liquidity, cumulative_trade_volume, cumulative_fee_volume] AS held
    FROM {{history_utc}} JOIN pairs ON id = pair_id
), compared AS (
    SELECT archived.* EXCLUDE (measures), count(snapshot_id) AS stored_polls,
        bool_or(held IS NOT DISTINCT FROM measures) AS agrees
    FROM archived LEFT JOIN polls USING (pair_address, time) GROUP BY ALL
)
SELECT pair_address, time, if(stored_polls = 0, 'added', if(agrees, 'confirmed', 'differs')) AS action, stored_polls,
    price, liquidity, cumulative_trade_volume, cumulative_fee_volume
FROM compared
