-- Distinct tracking id and destination city pairs over all shipment landings.
WITH geo AS (
    SELECT geo_key, pincode, city,
           CASE WHEN city IN ('HALVERTON', 'HALVERTON EAST', 'MIRBECK', 'OSSLAND', 'TARNE VALE') THEN 'HALVERTON METRO'
                ELSE city_combined END AS destination_city
    FROM geo_dim
)
SELECT DISTINCT s.tracking_id, g.destination_city
FROM shipments s LEFT JOIN geo g ON s.geo_key = g.geo_key
