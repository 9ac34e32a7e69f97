WITH uses AS {{views/footprints}}
SELECT w.job_id AS upstream_job_id, r.job_id AS downstream_job_id, count(*) AS shared_tables,
       min(table_name) AS first_table
FROM uses w JOIN uses r USING (table_name)
WHERE w.access = 'write' AND r.access = 'read' AND w.job_id <> r.job_id
GROUP BY ALL
