-- Per task day, tasks whose tracking id has no shipment landing.
WITH marked AS (
    SELECT t.task_date_key, t.tracking_id,
           t.tracking_id NOT IN (SELECT tracking_id FROM shipments) AS orphan
    FROM delivery_tasks t
), per_day AS (
    SELECT task_date_key, count(*) FILTER (WHERE orphan) AS orphan_rows,
           count(DISTINCT CASE WHEN orphan THEN tracking_id END) AS orphan_ids, count(*) AS all_rows
    FROM marked GROUP BY task_date_key
)
SELECT task_date_key, orphan_rows, orphan_ids, CASE WHEN all_rows > 0 THEN round_even(CAST(orphan_rows AS DOUBLE) / all_rows * 100 * 100, 0) / 100 ELSE 0.0 END AS share_pct
FROM per_day WHERE orphan_rows > 0
