SELECT job_name, coalesce(job_id, 'No job found with name ''' || job_name || '''') AS report
FROM (SELECT DISTINCT job_name FROM requests WHERE tool = 'job_id_by_name' AND job_name <> '')
LEFT JOIN {{name_directory}} USING (job_name)
