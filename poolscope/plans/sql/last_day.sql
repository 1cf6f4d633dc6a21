-- The filled history of the 24 hours up to the newest minute.
SELECT * FROM {{filled_history}}
QUALIFY minute >= max(minute) OVER () - INTERVAL 24 HOURS
