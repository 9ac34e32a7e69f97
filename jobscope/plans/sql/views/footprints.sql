SELECT DISTINCT job_id, access, table_name FROM {{views/accesses}} WHERE job_id IS NOT NULL
