SELECT job_id, run_id, result_state, trigger_type, period_start_time, period_end_time,
       coalesce(run_duration_seconds, 0) AS duration_seconds
FROM job_run_timeline
QUALIFY row_number() OVER (
    PARTITION BY job_id
    ORDER BY period_start_time DESC, run_id DESC, result_state DESC, trigger_type DESC,
             period_end_time DESC, run_duration_seconds DESC
) = 1
