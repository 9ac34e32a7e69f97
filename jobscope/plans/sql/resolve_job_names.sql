SELECT request_id, coalesce(nullif(r.job_id, ''), d.job_id) AS job_id,
       CASE WHEN r.job_id <> '' THEN 'given' WHEN d.job_id IS NOT NULL THEN 'by_name'
            WHEN r.job_name <> '' THEN 'unknown_name' ELSE 'none' END AS resolution,
       CASE WHEN r.job_name <> '' THEN coalesce(d.name_matches, 0) END AS name_matches
FROM requests r LEFT JOIN {{name_directory}} d USING (job_name)
