SELECT job_id, run_id, period_start_time, result_state, termination_code FROM job_run_timeline
