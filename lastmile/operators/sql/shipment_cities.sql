-- Every shipment landing with its destination city, one row per matching geography row.
WITH geo AS (
    SELECT geo_key, pincode, city,
           CASE WHEN city IN ('HALVERTON', 'HALVERTON EAST', 'MIRBECK', 'OSSLAND', 'TARNE VALE') THEN 'HALVERTON METRO'
                ELSE city_combined END AS destination_city
    FROM geo_dim
)
SELECT s.tracking_id, s.geo_key, s.loaded_at, g.destination_city
FROM shipments s LEFT JOIN geo g ON s.geo_key = g.geo_key
