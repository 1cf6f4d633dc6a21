-- The logarithmic price change between adjacent minutes.
WITH closes AS (SELECT * FROM {{minute_closes}} WHERE price > 0)
SELECT late.pair_id, late.minute, ln(late.price / early.price) AS change
FROM closes AS late
JOIN closes AS early ON early.pair_id = late.pair_id AND early.minute = late.minute - INTERVAL 1 MINUTE
