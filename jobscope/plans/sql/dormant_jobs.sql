SELECT job_id, name, trigger_type, paused, last_start
FROM (
    SELECT *, min(change_time) OVER (PARTITION BY job_id) AS created_at
    FROM jobs
    QUALIFY row_number() OVER (
        PARTITION BY job_id ORDER BY change_time DESC, delete_time IS NULL, name DESC, trigger_type DESC, paused DESC
    ) = 1
)
LEFT JOIN (SELECT job_id, max(period_start_time) AS last_start FROM job_run_timeline GROUP BY job_id) USING (job_id)
WHERE delete_time IS NULL AND greatest(created_at, last_start) < TIMESTAMP '2024-01-01'
