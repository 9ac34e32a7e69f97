SELECT job_id, n,
       coalesce(
           'Last ' || n || ' runs for job ' || job_id || ':' || chr(10) || chr(10) || string_agg(
               '  Run ' || run_rank || ': ' || coalesce(result_state, 'None')
               || ' | Started: ' || replace(strftime(period_start_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
               || ' | Duration: ' || duration_seconds || 's | Termination: ' || coalesce(termination_code, 'None'),
               chr(10) ORDER BY run_rank
           ),
           'No run history found for job ID ''' || job_id || ''''
       ) AS report
FROM {{views/asked_histories}} LEFT JOIN {{views/history_rows}} USING (job_id, n)
GROUP BY job_id, n
