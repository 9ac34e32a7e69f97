SELECT * FROM {{job_events}} WHERE job_id IN (SELECT job_id FROM requests WHERE tool = 'job_lineage' AND job_id <> '')
