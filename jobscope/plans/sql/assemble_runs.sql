SELECT job_id, run_id, min(period_start_time) OVER run AS started_at, max(period_end_time) OVER run AS ended_at,
       count(DISTINCT period_start_time) OVER run AS periods,
       count(DISTINCT if(result_state IS NULL, NULL, period_start_time)) OVER run AS results,
       result_state, termination_code, run_duration_seconds
FROM job_run_timeline
WINDOW run AS (PARTITION BY job_id, run_id)
QUALIFY row_number() OVER (
    PARTITION BY job_id, run_id
    ORDER BY period_start_time DESC, result_state DESC, termination_code DESC, run_duration_seconds DESC
) = 1
