SELECT job_id, change_time, cron, timezone, periodic_interval, periodic_units FROM {{job_log}}
