SELECT file_name, line_no,
    try_strptime(regexp_extract(file_name, 'archive_(\d{4}_\d\d_\d\d)\.jsonl\.gz$', 1), '%Y_%m_%d')::DATE AS day,
    archived_at IS NOT NULL AS is_readable, archived_at, len(elements)::INT AS records,
    try_cast(regexp_extract(document ->> '$.data.total', '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT) AS total,
    if(json_type(elements[1], '$.address') = 'VARCHAR', elements[1] ->> '$.address', NULL) AS first_address,
    if(json_type(elements[-1], '$.address') = 'VARCHAR', elements[-1] ->> '$.address', NULL) AS last_address
FROM archive_lines LEFT JOIN {{line_arrays}} USING (file_name, line_no)
