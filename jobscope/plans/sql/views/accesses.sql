SELECT CASE WHEN entity_type = 'JOB' THEN entity_metadata.job_info.job_id END AS job_id,
       access, table_name, created_by, event_date, event_time
FROM (
    SELECT *, 'read' AS access, source_table_full_name AS table_name FROM table_lineage
    UNION ALL
    SELECT *, 'write', target_table_full_name FROM table_lineage
)
WHERE table_name <> ''
