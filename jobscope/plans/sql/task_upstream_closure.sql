WITH RECURSIVE edges AS (SELECT *, count(DISTINCT task_key) OVER (PARTITION BY job_id) AS size
    FROM {{views/task_edges}}),
walks AS (
    SELECT job_id, task_key, dependency AS upstream_key, 1 AS hops FROM edges
    UNION
    SELECT w.job_id, w.task_key, e.dependency, hops + 1
    FROM walks w JOIN edges e ON e.job_id = w.job_id AND e.task_key = w.upstream_key
    WHERE hops < size
)
SELECT job_id, task_key, upstream_key, min(hops) AS hops FROM walks GROUP BY ALL
