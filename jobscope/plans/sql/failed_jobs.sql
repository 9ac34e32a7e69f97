SELECT job_id, coalesce(nullif(name, ''), job_id) AS job_label, result_state, period_start_time, termination_code
FROM {{failed_periods}} LEFT JOIN {{views/current_names}} USING (job_id)
WHERE period_start_time >= TIMESTAMP '2024-01-30'
