SELECT * FROM job_run_timeline WHERE result_state IS NOT NULL
