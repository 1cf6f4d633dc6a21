-- History with plain UTC times, and each row's minute and hour.
SELECT *, date_trunc('minute', created_at) AS minute, date_trunc('hour', created_at) AS hour
FROM (SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM pair_history)
