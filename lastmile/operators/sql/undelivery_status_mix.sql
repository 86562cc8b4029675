-- Latest landings per city and first failure reason, with the reason's share of the city's failures.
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
g AS (
    SELECT l.destination_city, c.first_undelivery_status, count(*) AS shipments
    FROM current c LEFT JOIN geo l ON c.geo_key = l.geo_key
    WHERE c.first_undelivery_status IS NOT NULL
    GROUP BY 1, 2
)
SELECT destination_city, first_undelivery_status, shipments,
       CASE WHEN sum(shipments) OVER (PARTITION BY destination_city) > 0 THEN round_even(CAST(shipments AS DOUBLE) / sum(shipments) OVER (PARTITION BY destination_city) * 100 * 100, 0) / 100 ELSE 0.0 END AS share_pct
FROM g
