SELECT job_id,
       coalesce('Job ' || job_id || ' was created by: ' || creator,
           'No job found with ID ''' || job_id || '''') AS report
FROM (SELECT DISTINCT job_id FROM requests WHERE tool = 'job_creator' AND job_id IS NOT NULL)
LEFT JOIN {{job_creator}} USING (job_id)
