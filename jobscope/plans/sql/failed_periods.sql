SELECT * FROM job_run_timeline WHERE result_state IN ('ERROR', 'FAILED', 'TIMEDOUT')
