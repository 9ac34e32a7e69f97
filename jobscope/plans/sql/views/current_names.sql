SELECT job_id, name
FROM jobs
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC, name DESC) = 1
