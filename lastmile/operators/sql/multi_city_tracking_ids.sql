-- Tracking ids whose landings reach two or more cities, with their task rows.
WITH geo AS (
    SELECT geo_key, pincode, city,
           CASE WHEN city IN ('HALVERTON', 'HALVERTON EAST', 'MIRBECK', 'OSSLAND', 'TARNE VALE') THEN 'HALVERTON METRO'
                ELSE city_combined END AS destination_city
    FROM geo_dim
),
city_map AS (
    SELECT DISTINCT s.tracking_id, g.destination_city FROM shipments s LEFT JOIN geo g ON s.geo_key = g.geo_key
), multi AS (
    SELECT tracking_id, count(destination_city) AS city_count FROM city_map GROUP BY tracking_id HAVING count(destination_city) >= 2
)
SELECT m.tracking_id, m.city_count, (SELECT count(*) FROM delivery_tasks t WHERE t.tracking_id = m.tracking_id) AS task_rows
FROM multi m
