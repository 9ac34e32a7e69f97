SELECT job_id, run_id, period_start_time, result_state, coalesce(nullif(name, ''), job_id) AS job_label
FROM job_run_timeline LEFT JOIN {{views/current_names}} USING (job_id)
