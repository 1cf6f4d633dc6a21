WITH changes AS (
    SELECT *, seen IS DISTINCT FROM lag(seen) OVER polls AS changed FROM {{attribute_sightings}}
    WINDOW polls AS (PARTITION BY address ORDER BY created_at, snapshot_id)
), numbered AS (
    SELECT *, (sum(changed::INT) OVER (PARTITION BY address ORDER BY created_at, snapshot_id))::INT AS version
    FROM changes
), versions AS (
    SELECT address, version, seen, min(created_at) AS valid_from, count(*) AS polls FROM numbered GROUP BY ALL
)
SELECT address, version, seen.*, valid_from,
    lead(valid_from) OVER (PARTITION BY address ORDER BY version) AS valid_to, polls
FROM versions
