-- Pickup-to-first-dispatch days per city from the latest landing of each shipment.
WITH geo AS (
    SELECT geo_key, pincode, city,
           CASE WHEN city IN ('HALVERTON', 'HALVERTON EAST', 'MIRBECK', 'OSSLAND', 'TARNE VALE') THEN 'HALVERTON METRO'
                ELSE city_combined END AS destination_city
    FROM geo_dim
),
current AS (
    SELECT * FROM shipments
    -- The latest landing wins; ties on loaded_at go to the largest row, column by column.
    QUALIFY row_number() OVER (PARTITION BY tracking_id
                               ORDER BY loaded_at DESC, geo_key DESC NULLS LAST, origin_date_key DESC NULLS LAST, first_ofd_date_key DESC NULLS LAST, first_undelivery_status DESC NULLS LAST, seller_type DESC NULLS LAST, payment_type DESC NULLS LAST, shipment_type DESC NULLS LAST, created_date_key DESC NULLS LAST, promise_date_key DESC NULLS LAST, breach_bucket DESC NULLS LAST, current_status DESC NULLS LAST, hub_date_key DESC NULLS LAST, rto_date_key DESC NULLS LAST, promise_ts DESC NULLS LAST, last_undelivery_status DESC NULLS LAST) = 1
),
labels AS (SELECT DISTINCT geo_key, destination_city FROM geo),
times AS (
    SELECT l.destination_city,
           CAST(date_diff('day', CAST(strptime(CAST(c.origin_date_key AS VARCHAR), '%Y%m%d') AS DATE), CAST(strptime(CAST(c.first_ofd_date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS INTEGER) AS days
    FROM current c LEFT JOIN labels l ON c.geo_key = l.geo_key
    WHERE c.origin_date_key IS NOT NULL AND c.first_ofd_date_key IS NOT NULL
)
SELECT destination_city, count(*) AS shipments, avg(days) AS mean_days,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS p50_days, CAST(quantile_disc(days, 0.9) AS INTEGER) AS p90_days,
       CAST(max(days) AS INTEGER) AS max_days
FROM times GROUP BY destination_city
