SELECT job_id, result_state, period_start_time, coalesce(run_duration_seconds, 0) AS duration_seconds,
       400::BIGINT AS expected_seconds, duration_seconds <= 400 AS compliant
FROM {{last_finished_runs}}
