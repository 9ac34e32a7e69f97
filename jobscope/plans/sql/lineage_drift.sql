SELECT job_id, access, table_name, if(min(event_date) >= DATE '2024-01-17', 'added', 'dropped') AS drift,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM {{views/accesses}}
WHERE job_id IN (SELECT job_id FROM {{job_events}} GROUP BY job_id
    HAVING count(DISTINCT event_date >= DATE '2024-01-17') = 2)
GROUP BY job_id, access, table_name
HAVING count(DISTINCT event_date >= DATE '2024-01-17') = 1
