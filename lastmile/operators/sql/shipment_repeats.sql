-- Tracking ids landed more than once, whether the landings differ, and when they landed.
WITH per_row AS (
    SELECT *, count(*) AS n FROM shipments GROUP BY ALL
)
SELECT tracking_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(DISTINCT geo_key) AS geo_keys,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM per_row
GROUP BY tracking_id
HAVING sum(n) > 1
