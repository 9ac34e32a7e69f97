SELECT name AS job_name, min(job_id) AS job_id, count(*) AS name_matches
FROM {{views/current_names}}
WHERE name <> ''
GROUP BY name
