-- Distinct breached shipments per city and days from the promise day to the first OFD, RTO or as-of day.
WITH geo AS (
    SELECT geo_key, pincode, city,
           CASE WHEN city IN ('HALVERTON', 'HALVERTON EAST', 'MIRBECK', 'OSSLAND', 'TARNE VALE') THEN 'HALVERTON METRO'
                ELSE city_combined END AS destination_city
    FROM geo_dim
),
rows AS (
    SELECT s.tracking_id, g.destination_city,
           CAST(date_diff('day', CAST(timezone('UTC', s.promise_ts) AS DATE),
                          coalesce(CAST(strptime(CAST(coalesce(s.first_ofd_date_key, s.rto_date_key) AS VARCHAR), '%Y%m%d') AS DATE), DATE '2026-12-01')) AS INTEGER) AS lateness_days
    FROM shipments s LEFT JOIN geo g ON s.geo_key = g.geo_key
    WHERE s.seller_type IS NOT NULL AND s.seller_type NOT IN ('SELF_SHIP', 'BULK', 'INTERNAL', 'WAREHOUSE_X', 'RETURNS_HUB', 'CROSS_DOCK', 'EXPORT', 'IMPORT', 'PILOT_A', 'PILOT_B', 'PILOT_C', 'TEST')
      AND s.breach_bucket IS NOT NULL
      AND s.breach_bucket NOT IN ('01 Promise Not Due', '02 Delivered On Time', '03 Out For Delivery On Time', '05 Returned On Time')
      AND s.promise_ts IS NOT NULL
)
SELECT destination_city, lateness_days, count(DISTINCT tracking_id) AS shipments
FROM rows GROUP BY 1, 2
