SELECT r.job_id, run_id, started_at, change_time AS version_time, name, run_as_user_name,
       CASE WHEN change_time IS NULL THEN 'no_version' WHEN delete_time IS NOT NULL THEN 'deleted'
            WHEN paused THEN 'paused' ELSE 'active' END AS job_state
FROM (SELECT job_id, run_id, min(period_start_time) AS started_at FROM job_run_timeline GROUP BY job_id, run_id) r
LEFT JOIN jobs j ON j.job_id = r.job_id AND change_time <= started_at
QUALIFY row_number() OVER (
    PARTITION BY r.job_id, run_id
    ORDER BY change_time DESC, delete_time IS NULL, paused DESC, name DESC, run_as_user_name DESC
) = 1
