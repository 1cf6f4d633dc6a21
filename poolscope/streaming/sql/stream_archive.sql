SELECT * FROM {{archive_write}}
