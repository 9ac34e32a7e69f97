SELECT * FROM job_run_timeline WHERE period_start_time >= TIMESTAMP '2024-01-30'
