SELECT job_id,
       CASE WHEN run_id IS NULL THEN 'No runs found for job ID ''' || job_id || ''''
            ELSE concat_ws(
                chr(10),
                'Job ' || job_id || ' latest run:',
                '  Status:   ' || coalesce(result_state, 'None'),
                '  Trigger:  ' || coalesce(trigger_type, 'None'),
                '  Started:  ' || replace(strftime(period_start_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                '  Ended:    ' || coalesce(replace(strftime(period_end_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
                    'None'),
                '  Duration: ' || duration_seconds || 's'
            ) END AS report
FROM (SELECT DISTINCT job_id FROM requests WHERE tool = 'job_status' AND job_id IS NOT NULL)
LEFT JOIN {{job_status}} USING (job_id)
