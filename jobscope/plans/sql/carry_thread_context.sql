SELECT request_id, coalesce(r.thread_id, 'default') AS thread_id,
       if(resolution = 'none', last_value(own.job_id IGNORE NULLS) OVER so_far, own.job_id) AS job_id,
       if(resolution = 'none', max(if(own.job_id IS NULL, NULL, request_id)) OVER so_far, NULL) AS inherited_from
FROM requests r JOIN {{resolve_job_names}} own USING (request_id)
WINDOW so_far AS (PARTITION BY coalesce(r.thread_id, 'default') ORDER BY request_id)
