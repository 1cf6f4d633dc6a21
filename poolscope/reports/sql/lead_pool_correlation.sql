WITH changes AS {{minute_returns}},
leader AS (
    SELECT pair_id FROM pair_history GROUP BY ALL ORDER BY count(DISTINCT snapshot_id) DESC, pair_id LIMIT 1
), lead_changes AS (SELECT * FROM changes SEMI JOIN leader USING (pair_id))
SELECT own.pair_id, led.pair_id AS lead_pair_id, count(*) AS shared_minutes,
    if(count(DISTINCT own.change) > 1 AND count(DISTINCT led.change) > 1, corr(own.change, led.change), NULL)
        AS correlation,
    if(count(DISTINCT led.change) > 1, regr_slope(own.change, led.change), NULL) AS beta
FROM changes AS own JOIN lead_changes AS led ON led.minute = own.minute AND led.pair_id != own.pair_id
GROUP BY ALL HAVING count(*) >= 30
