-- A walk that is as long as the job has tasks must have gone through a cycle.
WITH RECURSIVE edges AS {{views/task_edges}},
walks AS (
    SELECT job_id, task_key, 0 AS steps, count(*) OVER (PARTITION BY job_id) AS size FROM {{views/current_tasks}}
    UNION
    SELECT e.job_id, e.task_key, steps + 1, size
    FROM walks w JOIN edges e ON e.job_id = w.job_id AND e.dependency = w.task_key
    WHERE steps < size
)
SELECT job_id, task_key, max(steps) = max(size) AS is_blocked, if(is_blocked, NULL, max(steps)) AS stage
FROM walks
GROUP BY job_id, task_key
