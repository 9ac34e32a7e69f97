SELECT job_id, run_id, period_start_time, coalesce(run_duration_seconds, 0) AS duration_seconds FROM job_run_timeline
