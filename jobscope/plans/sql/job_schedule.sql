SELECT job_id, coalesce(trigger_type, '') = '' AS is_manual, trigger_type, paused,
       cron, timezone, periodic_interval, periodic_units
FROM {{job_versions}}
QUALIFY row_number() OVER (
    PARTITION BY job_id
    ORDER BY change_time DESC, trigger_type DESC, paused DESC, cron DESC, timezone DESC,
             periodic_interval DESC, periodic_units DESC
) = 1
