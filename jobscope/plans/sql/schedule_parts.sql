SELECT job_id, is_manual, NOT is_manual AND coalesce(cron, '') <> '' AS has_cron,
       NOT is_manual AND coalesce(periodic_interval, 0) <> 0 AS has_interval
FROM {{job_schedule}}
