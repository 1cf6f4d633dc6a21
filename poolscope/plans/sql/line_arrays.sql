-- The readable archive lines, with their time and the elements of their page.
SELECT file_name, line_no, archived_at, document, json_extract(document, '$.data.pairs[*]') AS elements
FROM (
    SELECT *,
        if(json_valid(line), line, NULL) AS document,
        document ->> '$.timestamp' AS stamp,
        try_strptime(stamp, '%Y_%m_%dT%H_%M:00') AS archived_at
    FROM archive_lines
)
WHERE strftime(archived_at, '%Y_%m_%dT%H_%M:00') = stamp AND json_type(document, '$.data.pairs') = 'ARRAY'
