SELECT request_id,
       CASE WHEN coalesce(tool, '') NOT IN (
                'job_id_by_name', 'job_creator', 'job_status', 'job_run_history', 'failed_jobs',
                'job_sla', 'job_task_list', 'job_schedule', 'job_lineage'
            ) THEN 'unknown_tool'
            WHEN tool = 'job_id_by_name' AND coalesce(job_name, '') = '' THEN 'no_job'
            WHEN tool <> 'failed_jobs' AND coalesce(job_name, '') = '' AND context.job_id IS NULL THEN 'no_job'
            WHEN tool = 'job_run_history' AND n < 0 THEN 'negative_n'
            WHEN tool = 'job_sla' AND expected_seconds IS NULL THEN 'no_limit' END AS fault
FROM requests JOIN {{carry_thread_context}} context USING (request_id)
