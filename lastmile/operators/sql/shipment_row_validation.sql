-- Shipment landings failing shape checks: one row per landing and failed check.
SELECT tracking_id, loaded_at, 'tracking_id_format' AS reason FROM shipments WHERE (tracking_id IS NULL OR NOT regexp_full_match(tracking_id, 'TR[0-9]{14}'))
UNION ALL
SELECT tracking_id, loaded_at, 'seller_missing' AS reason FROM shipments WHERE seller_type IS NULL
UNION ALL
SELECT tracking_id, loaded_at, 'geo_key_missing' AS reason FROM shipments WHERE geo_key IS NULL
UNION ALL
SELECT tracking_id, loaded_at, 'geo_key_unknown' AS reason FROM shipments WHERE geo_key IS NOT NULL AND geo_key NOT IN (SELECT geo_key FROM geo_dim WHERE geo_key IS NOT NULL)
UNION ALL
SELECT tracking_id, loaded_at, 'promise_missing' AS reason FROM shipments WHERE promise_date_key IS NULL OR promise_ts IS NULL
UNION ALL
SELECT tracking_id, loaded_at, 'bad_date_key' AS reason FROM shipments WHERE (created_date_key IS NOT NULL AND NOT (regexp_full_match(CAST(created_date_key AS VARCHAR), '[0-9]{8}') AND try_strptime(CAST(created_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL)) OR (origin_date_key IS NOT NULL AND NOT (regexp_full_match(CAST(origin_date_key AS VARCHAR), '[0-9]{8}') AND try_strptime(CAST(origin_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL)) OR (hub_date_key IS NOT NULL AND NOT (regexp_full_match(CAST(hub_date_key AS VARCHAR), '[0-9]{8}') AND try_strptime(CAST(hub_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL)) OR (first_ofd_date_key IS NOT NULL AND NOT (regexp_full_match(CAST(first_ofd_date_key AS VARCHAR), '[0-9]{8}') AND try_strptime(CAST(first_ofd_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL)) OR (rto_date_key IS NOT NULL AND NOT (regexp_full_match(CAST(rto_date_key AS VARCHAR), '[0-9]{8}') AND try_strptime(CAST(rto_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL)) OR (promise_date_key IS NOT NULL AND NOT (regexp_full_match(CAST(promise_date_key AS VARCHAR), '[0-9]{8}') AND try_strptime(CAST(promise_date_key AS VARCHAR), '%Y%m%d') IS NOT NULL))
UNION ALL
SELECT tracking_id, loaded_at, 'milestone_order' AS reason FROM shipments WHERE coalesce(origin_date_key < created_date_key, false) OR coalesce(hub_date_key < created_date_key, false) OR coalesce(first_ofd_date_key < created_date_key, false)
