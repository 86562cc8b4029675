-- Current state: one row per tracking id, its latest landing; ties on loaded_at go to the largest row.
SELECT * FROM shipments
QUALIFY row_number() OVER (PARTITION BY tracking_id
                           ORDER BY loaded_at DESC, geo_key DESC NULLS LAST, origin_date_key DESC NULLS LAST, first_ofd_date_key DESC NULLS LAST, first_undelivery_status DESC NULLS LAST, seller_type DESC NULLS LAST, payment_type DESC NULLS LAST, shipment_type DESC NULLS LAST, created_date_key DESC NULLS LAST, promise_date_key DESC NULLS LAST, breach_bucket DESC NULLS LAST, current_status DESC NULLS LAST, hub_date_key DESC NULLS LAST, rto_date_key DESC NULLS LAST, promise_ts DESC NULLS LAST, last_undelivery_status DESC NULLS LAST) = 1
