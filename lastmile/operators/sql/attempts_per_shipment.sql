-- How many tracking ids needed each number of distinct customer runs.
WITH per_id AS (
    SELECT tracking_id, count(DISTINCT tasklist_id) AS attempts
    FROM delivery_tasks
    WHERE lower(tasklist_type) = 'runsheet' AND lower(attempt_type) = 'customer' AND tasklist_id IS NOT NULL
    GROUP BY tracking_id
)
SELECT attempts, count(*) AS tracking_ids FROM per_id GROUP BY attempts
