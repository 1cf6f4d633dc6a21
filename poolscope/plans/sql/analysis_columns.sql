-- The window metrics of `kept` side by side, as in the analysis table.
SELECT pair_id, minute AS time, price, liquidity, trade_volume, fee_volume,
    max(activity) FILTER (w = 5) AS "pct_minutes_with_volume_5m",
    max(mean) FILTER (w = 5) AS "liquidity_5m_avg",
    max(fees) FILTER (w = 5) AS "fees_5m_avg",
    max(fee_yield) FILTER (w = 5) AS "24h_fee_to_tvl_5m_avg",
    max(adjusted_yield) FILTER (w = 5) AS "geek_24h_fee_to_tvl_5m_avg",
    max(activity) FILTER (w = 15) AS "pct_minutes_with_volume_15m",
    max(mean) FILTER (w = 15) AS "liquidity_15m_avg",
    max(fees) FILTER (w = 15) AS "fees_15m_avg",
    max(fee_yield) FILTER (w = 15) AS "24h_fee_to_tvl_15m_avg",
    max(adjusted_yield) FILTER (w = 15) AS "geek_24h_fee_to_tvl_15m_avg",
    max(activity) FILTER (w = 30) AS "pct_minutes_with_volume_30m",
    max(mean) FILTER (w = 30) AS "liquidity_30m_avg",
    max(fees) FILTER (w = 30) AS "fees_30m_avg",
    max(fee_yield) FILTER (w = 30) AS "24h_fee_to_tvl_30m_avg",
    max(adjusted_yield) FILTER (w = 30) AS "geek_24h_fee_to_tvl_30m_avg",
    max(activity) FILTER (w = 60) AS "pct_minutes_with_volume_1h",
    max(mean) FILTER (w = 60) AS "liquidity_1h_avg",
    max(fees) FILTER (w = 60) AS "fees_1h_avg",
    max(fee_yield) FILTER (w = 60) AS "24h_fee_to_tvl_1h_avg",
    max(adjusted_yield) FILTER (w = 60) AS "geek_24h_fee_to_tvl_1h_avg",
    max(activity) FILTER (w = 360) AS "pct_minutes_with_volume_6h",
    max(mean) FILTER (w = 360) AS "liquidity_6h_avg",
    max(fees) FILTER (w = 360) AS "fees_6h_avg",
    max(fee_yield) FILTER (w = 360) AS "24h_fee_to_tvl_6h_avg",
    max(adjusted_yield) FILTER (w = 360) AS "geek_24h_fee_to_tvl_6h_avg",
    max(activity) FILTER (w = 720) AS "pct_minutes_with_volume_12h",
    max(mean) FILTER (w = 720) AS "liquidity_12h_avg",
    max(fees) FILTER (w = 720) AS "fees_12h_avg",
    max(fee_yield) FILTER (w = 720) AS "24h_fee_to_tvl_12h_avg",
    max(adjusted_yield) FILTER (w = 720) AS "geek_24h_fee_to_tvl_12h_avg",
    max(activity) FILTER (w = 1440) AS "pct_minutes_with_volume_1d",
    max(mean) FILTER (w = 1440) AS "liquidity_1d_avg",
    max(fees) FILTER (w = 1440) AS "fees_1d_avg",
    max(fee_yield) FILTER (w = 1440) AS "24h_fee_to_tvl_1d_avg",
    max(adjusted_yield) FILTER (w = 1440) AS "geek_24h_fee_to_tvl_1d_avg"
FROM {{window_metrics}}
WHERE trade_volume IS NOT NULL AND fee_volume IS NOT NULL
GROUP BY pair_id, n, minute, price, liquidity, trade_volume, fee_volume
