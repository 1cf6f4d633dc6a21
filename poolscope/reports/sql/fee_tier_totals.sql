SELECT created_at::DATE AS day, bin_step, base_fee_percentage, count(DISTINCT pair_id) AS pools,
    count(*) AS polls, sum(trade_delta) AS trade_volume, sum(fee_delta) AS fee_volume,
    if(trade_volume > 0, 100 * fee_volume / trade_volume, NULL) AS effective_fee_percentage
FROM {{poll_deltas}} JOIN pairs ON id = pair_id
GROUP BY CUBE (day, bin_step, base_fee_percentage) HAVING count(*) > 0
