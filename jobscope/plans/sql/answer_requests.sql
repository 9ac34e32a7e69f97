WITH prepared AS MATERIALIZED (
    SELECT request_id, context.thread_id, r.tool AS asked_tool, context.job_id, job_name, n, hours, expected_seconds,
           fault,
           CASE WHEN fault IS NOT NULL THEN NULL
                WHEN r.tool <> 'failed_jobs' AND context.job_id IS NULL THEN 'job_id_by_name'
                ELSE r.tool END AS tool
    FROM requests r
    JOIN {{carry_thread_context}} context USING (request_id)
    JOIN {{validate_requests}} USING (request_id)
),
texts AS (WITH requests AS (FROM prepared) FROM {{views/reports}})
SELECT request_id, thread_id, asked_tool AS tool, job_id,
       CASE WHEN fault IS NOT NULL THEN 'error' WHEN report LIKE 'No %' THEN 'not_found' ELSE 'ok' END AS status,
       report AS answer,
       'Error: ' || CASE fault WHEN 'unknown_tool' THEN 'this is not one of the lookups that can be answered'
                               WHEN 'no_job' THEN 'no job was named'
                               WHEN 'negative_n' THEN 'the number of runs must not be negative'
                               WHEN 'no_limit' THEN 'an SLA check needs a time limit in seconds' END AS error
FROM prepared p
LEFT JOIN texts t
  ON t.tool = p.tool
 AND t.subject = CASE p.tool WHEN 'job_id_by_name' THEN job_name WHEN 'failed_jobs' THEN '' ELSE job_id END
 AND t.amount = CASE p.tool WHEN 'job_run_history' THEN coalesce(n, 5) WHEN 'failed_jobs' THEN coalesce(hours, 24)
                            WHEN 'job_sla' THEN expected_seconds ELSE 0 END
