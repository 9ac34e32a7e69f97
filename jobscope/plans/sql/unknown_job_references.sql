SELECT job_id, count(*) FILTER (kind = 'run') AS timeline_rows, count(*) FILTER (kind = 'task') AS task_rows,
       count(*) FILTER (kind = 'event') AS lineage_rows, max(period_start_time) AS last_start
FROM (
    SELECT job_id, 'run' AS kind, period_start_time FROM job_run_timeline
    UNION ALL SELECT job_id, 'task', NULL FROM job_tasks
    UNION ALL SELECT job_id, 'event', NULL FROM {{job_events}}
)
WHERE job_id NOT IN (SELECT job_id FROM jobs)
GROUP BY job_id
