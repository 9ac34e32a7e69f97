SELECT job_id, expected_seconds,
       CASE WHEN run_id IS NULL THEN 'No completed runs found for job ID ''' || job_id || ''''
            ELSE concat_ws(
                chr(10),
                'SLA Check for job ' || job_id || ':',
                '  Expected:  <= ' || expected_seconds || 's',
                '  Actual:    ' || coalesce(run_duration_seconds, 0) || 's',
                '  Status:    ' || result_state,
                '  SLA:       ' || if(coalesce(run_duration_seconds, 0) <= expected_seconds, '✅ COMPLIANT',
                    '❌ BREACHED')
            ) END AS report
FROM (
    SELECT DISTINCT job_id, expected_seconds
    FROM requests
    WHERE tool = 'job_sla' AND job_id IS NOT NULL AND expected_seconds IS NOT NULL
)
LEFT JOIN {{last_finished_runs}} USING (job_id)
