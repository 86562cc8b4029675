-- Attempt keys produced by two or more distinct (tracking id, task list) pairs.
SELECT tracking_id || CAST(tasklist_id AS VARCHAR) AS attempt_key,
       count(DISTINCT (tracking_id, tasklist_id)) AS pairs, count(*) AS rows
FROM delivery_tasks
WHERE tasklist_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT (tracking_id, tasklist_id)) >= 2
