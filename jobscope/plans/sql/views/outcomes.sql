SELECT DISTINCT *, result_state IN ('ERROR', 'FAILED', 'TIMEDOUT') AS failed
FROM job_run_timeline
WHERE result_state IS NOT NULL
