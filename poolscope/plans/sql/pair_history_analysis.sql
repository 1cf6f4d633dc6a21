WITH kept AS {{last_day}}
SELECT * FROM {{analysis_columns}}
