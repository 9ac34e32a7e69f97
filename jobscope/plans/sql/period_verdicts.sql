SELECT job_id, run_id, period_start_time, coalesce(run_duration_seconds, 0) <= 400 AS compliant,
       if(compliant, '✅ COMPLIANT', '❌ BREACHED') AS verdict
FROM {{closing_periods}}
