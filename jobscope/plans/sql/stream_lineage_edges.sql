SELECT job_id, source_table_full_name, target_table_full_name,
       min(event_date) AS first_date, max(event_date) AS last_date, count(DISTINCT event_date) AS days_seen
FROM {{job_events}}
GROUP BY ALL
