-- Shipment and task rows per seller code as written, and whether the mart excludes them.
WITH s AS (
    SELECT seller_type, count(*) AS shipment_rows, count(DISTINCT tracking_id) AS shipment_ids FROM shipments GROUP BY seller_type
), t AS (
    SELECT seller_type, count(*) AS task_rows FROM delivery_tasks GROUP BY seller_type
), k AS (
    SELECT seller_type FROM s UNION SELECT seller_type FROM t
)
SELECT k.seller_type, coalesce(s.shipment_rows, 0) AS shipment_rows, coalesce(s.shipment_ids, 0) AS shipment_ids,
       coalesce(t.task_rows, 0) AS task_rows,
       k.seller_type IS NULL OR k.seller_type IN ('SELF_SHIP', 'BULK', 'INTERNAL', 'WAREHOUSE_X', 'RETURNS_HUB', 'CROSS_DOCK', 'EXPORT', 'IMPORT', 'PILOT_A', 'PILOT_B', 'PILOT_C', 'TEST') AS excluded_shipments,
       k.seller_type IS NULL OR k.seller_type IN ('SELF_SHIP', 'BULK', 'INTERNAL', 'WAREHOUSE_X', 'RETURNS_HUB', 'CROSS_DOCK', 'EXPORT', 'IMPORT', 'PILOT_A', 'PILOT_B', 'PILOT_C', 'TEST', 'LOCAL_PLUS', 'CORNER_SHOP') AS excluded_tasks
FROM k
LEFT JOIN s ON k.seller_type IS NOT DISTINCT FROM s.seller_type
LEFT JOIN t ON k.seller_type IS NOT DISTINCT FROM t.seller_type
