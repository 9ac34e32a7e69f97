SELECT job_id,
       CASE WHEN is_manual IS NULL THEN 'No job found with ID ''' || job_id || ''''
            WHEN is_manual THEN 'Job ' || job_id || ' has no schedule (manual trigger only)'
            ELSE concat_ws(
                chr(10),
                'Schedule for job ' || job_id || ':',
                '  Trigger type: ' || trigger_type,
                '  Paused:       ' || CASE paused WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'None' END,
                CASE WHEN cron <> '' THEN '  Cron:         ' || cron END,
                CASE WHEN cron <> '' THEN '  Timezone:     ' || coalesce(timezone, 'None') END,
                CASE WHEN periodic_interval <> 0
                     THEN '  Every: ' || periodic_interval || ' ' || coalesce(periodic_units, 'None') END
            ) END AS report
FROM (SELECT DISTINCT job_id FROM requests WHERE tool = 'job_schedule' AND job_id IS NOT NULL)
LEFT JOIN {{job_schedule}} USING (job_id)
