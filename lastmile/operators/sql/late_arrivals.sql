-- Rows per source, business day and whole days from the business day to the UTC landing day.
SELECT 'shipments' AS source, created_date_key AS business_day,
       CAST(date_diff('day', CAST(strptime(CAST(created_date_key AS VARCHAR), '%Y%m%d') AS DATE), CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM shipments GROUP BY 1, 2, 3
UNION ALL
SELECT 'delivery_tasks', task_date_key,
       CAST(date_diff('day', CAST(strptime(CAST(task_date_key AS VARCHAR), '%Y%m%d') AS DATE), CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER),
       count(*)
FROM delivery_tasks GROUP BY 1, 2, 3
