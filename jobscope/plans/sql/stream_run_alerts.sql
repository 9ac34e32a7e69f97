SELECT job_id, run_id, period_start_time, kind, coalesce(nullif(name, ''), job_id) AS job_label
FROM (
    SELECT job_id, run_id, period_start_time, 'failed' AS kind FROM {{failed_periods}}
    UNION
    SELECT job_id, run_id, period_start_time, 'sla_breached' FROM {{closing_periods}} WHERE run_duration_seconds > 3600
)
LEFT JOIN {{views/current_names}} USING (job_id)
