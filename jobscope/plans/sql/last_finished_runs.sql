SELECT job_id, period_start_time, run_id, result_state, run_duration_seconds
FROM job_run_timeline
WHERE result_state IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY job_id ORDER BY period_start_time DESC, run_id DESC, result_state DESC, run_duration_seconds DESC
) = 1
