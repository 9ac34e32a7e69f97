SELECT job_id, min(period_start_time) AS first_failure_at
FROM {{failed_periods}}
WHERE period_start_time >= TIMESTAMP '2024-01-30'
GROUP BY job_id
