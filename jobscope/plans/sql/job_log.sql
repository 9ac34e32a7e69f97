SELECT job_id, name, creator_user_name, run_as_user_name, creator_id, change_time, delete_time, trigger_type, paused,
       "trigger".schedule.quartz_cron_expression AS cron, "trigger".schedule.timezone_id AS timezone,
       "trigger".periodic."interval" AS periodic_interval, "trigger".periodic.units AS periodic_units
FROM jobs
