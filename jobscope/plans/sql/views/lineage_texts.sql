WITH asked AS (SELECT DISTINCT job_id FROM requests WHERE tool = 'job_lineage' AND job_id IS NOT NULL),
items AS (
    SELECT job_id, event_date,
           '  Source: ' || coalesce(nullif(source_table_full_name, ''), 'N/A')
           || ' → Target: ' || coalesce(nullif(target_table_full_name, ''), 'N/A')
           || ' | By: ' || coalesce(created_by, 'None') || ' | Date: ' || event_date AS piece
    FROM {{job_lineage}} JOIN asked USING (job_id)
)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY event_date DESC, piece) AS piece_no, piece
FROM items
UNION ALL
SELECT job_id, 0,
       CASE WHEN job_id IN (SELECT job_id FROM items) THEN 'Table lineage for job ' || job_id || ':' || chr(10)
            ELSE 'No lineage found for job ID ''' || job_id || '''' END
FROM asked
