SELECT * FROM job_run_timeline ORDER BY period_start_time DESC
