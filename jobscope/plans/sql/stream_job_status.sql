SELECT job_id, run_id, result_state, period_start_time,
       max(if(result_state = 'SUCCEEDED', period_start_time, NULL)) OVER job AS last_success_at,
       max(if(result_state IN ('ERROR', 'FAILED', 'TIMEDOUT'), period_start_time, NULL)) OVER job AS last_failure_at
FROM job_run_timeline
WINDOW job AS (PARTITION BY job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY period_start_time DESC, run_id DESC, result_state DESC) = 1
