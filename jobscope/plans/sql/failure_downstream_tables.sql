SELECT d.table_name, hops, job_id AS failed_job_id
FROM {{views/first_failures}}
JOIN {{views/footprints}} written USING (job_id)
JOIN {{views/table_distances}} d ON d.origin = written.table_name
WHERE access = 'write'
QUALIFY row_number() OVER (PARTITION BY d.table_name ORDER BY hops, job_id) = 1
