SELECT job_id, run_id, target_table_full_name AS table_name,
       max(event_time) AS last_write_at, min(period_start_time) AS failed_at
FROM {{failed_periods}} JOIN {{job_events}} USING (job_id, run_id)
WHERE target_table_full_name <> ''
  AND event_time BETWEEN period_start_time - INTERVAL 24 HOURS AND period_start_time + INTERVAL 24 HOURS
GROUP BY ALL
