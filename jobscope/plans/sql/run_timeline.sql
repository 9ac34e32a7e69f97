SELECT * FROM job_run_timeline
