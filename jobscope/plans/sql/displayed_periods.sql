SELECT job_id, run_id, coalesce(result_state, 'None') AS result_state, coalesce(trigger_type, 'None') AS trigger_type,
       replace(strftime(period_start_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS period_start_time,
       coalesce(replace(strftime(period_end_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'None') AS period_end_time,
       coalesce(run_duration_seconds::VARCHAR, 'None') AS run_duration_seconds,
       coalesce(termination_code, 'None') AS termination_code
FROM job_run_timeline
