WITH versions AS (
    SELECT * FROM {{job_log}}
    QUALIFY row_number() OVER (
        PARTITION BY job_id, change_time
        ORDER BY delete_time IS NULL, name DESC, run_as_user_name DESC, trigger_type DESC, paused DESC,
                 cron DESC, timezone DESC, periodic_interval DESC, periodic_units DESC
    ) = 1
),
settings AS (
    SELECT job_id, change_time,
           unnest(['deleted', 'name', 'run_as_user_name', 'trigger_type', 'paused',
                   'cron', 'timezone', 'interval', 'units']) AS setting,
           unnest([(delete_time IS NOT NULL)::VARCHAR, name, run_as_user_name, trigger_type, paused::VARCHAR,
                   cron, timezone, periodic_interval::VARCHAR, periodic_units]) AS new_value
    FROM versions
)
SELECT job_id, change_time, setting, lag(new_value) OVER by_age AS old_value, new_value
FROM settings
WINDOW by_age AS (PARTITION BY job_id, setting ORDER BY change_time)
QUALIFY row_number() OVER by_age > 1 AND old_value IS DISTINCT FROM new_value
