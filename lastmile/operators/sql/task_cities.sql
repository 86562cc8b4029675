-- Every delivery task with each destination city of its shipment.
WITH geo AS (
    SELECT geo_key, pincode, city,
           CASE WHEN city IN ('HALVERTON', 'HALVERTON EAST', 'MIRBECK', 'OSSLAND', 'TARNE VALE') THEN 'HALVERTON METRO'
                ELSE city_combined END AS destination_city
    FROM geo_dim
),
city_map AS (
    SELECT DISTINCT s.tracking_id, g.destination_city FROM shipments s LEFT JOIN geo g ON s.geo_key = g.geo_key
)
SELECT t.tracking_id, t.tasklist_id, t.task_date_key, m.destination_city
FROM delivery_tasks t LEFT JOIN city_map m ON t.tracking_id = m.tracking_id
