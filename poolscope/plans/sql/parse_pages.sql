WITH arrays AS (SELECT struct_pack(snapshot_id, page, fetched_at) AS origin, elements FROM {{page_arrays}})
SELECT origin.snapshot_id, origin.page, pos, origin.fetched_at,
    COLUMNS(lambda name: NOT regexp_matches(name, '^origin$|^pos$|_min_|_hour_')), COLUMNS('_min_|_hour_')
FROM {{typed_elements}}
