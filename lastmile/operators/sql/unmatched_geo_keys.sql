-- Destination keys used by shipments that the geography dimension lacks.
SELECT geo_key, count(*) AS shipment_rows, count(DISTINCT tracking_id) AS tracking_ids,
       min(created_date_key) AS first_created, max(created_date_key) AS last_created
FROM shipments
WHERE geo_key IS NOT NULL AND geo_key NOT IN (SELECT geo_key FROM geo_dim)
GROUP BY geo_key
