WITH writes AS (
    SELECT *, lag(job_id) OVER in_order AS first_job_id, lag(event_time) OVER in_order AS previous_time
    FROM (
        SELECT DISTINCT table_name, event_time, job_id
        FROM {{views/accesses}}
        WHERE access = 'write' AND job_id IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY table_name ORDER BY event_time, job_id)
)
SELECT table_name, first_job_id, job_id AS second_job_id, count(*) AS collisions, max(event_time) AS last_collision_at
FROM writes
WHERE first_job_id <> job_id AND event_time <= previous_time + INTERVAL 10 MINUTES
GROUP BY ALL
