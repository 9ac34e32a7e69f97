WITH graphs AS (
    SELECT job_id, count(DISTINCT task_key) AS task_count,
           list([task_key, dependency] ORDER BY task_key, dependency) AS links
    FROM {{views/current_tasks}} LEFT JOIN {{views/task_dependencies}} USING (job_id, task_key)
    GROUP BY job_id
)
SELECT job_id, min(job_id) OVER alike AS group_id, count(*) OVER alike AS group_size, task_count
FROM graphs
WHERE task_count >= 2
WINDOW alike AS (PARTITION BY links)
QUALIFY group_size > 1
