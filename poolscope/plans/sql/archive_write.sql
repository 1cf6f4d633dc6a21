SELECT created_at::DATE AS day, strftime(created_at, '%Y_%m_%dT%H_%M:00') AS stamp,
    regexp_replace(body, '[\r\n]', '', 'g') AS data
FROM {{page_arrays}}
WHERE elements IS NOT NULL
