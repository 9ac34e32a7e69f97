WITH busiest AS (SELECT job_id FROM job_run_timeline GROUP BY job_id ORDER BY count(*) DESC, job_id LIMIT 1)
SELECT 'job_id_by_name' AS function_name, count(*) AS all_rows,
       count(*) FILTER (name IN (SELECT name FROM busiest JOIN {{views/current_names}} USING (job_id))) AS one_job_rows
FROM {{job_id_by_name}}
UNION ALL SELECT 'job_creator', count(*), count(*) FILTER (job_id IN (FROM busiest)) FROM {{job_creator}}
UNION ALL SELECT 'job_status', count(*), count(*) FILTER (job_id IN (FROM busiest)) FROM {{job_status}}
UNION ALL SELECT 'job_run_history', count(*), count(*) FILTER (job_id IN (FROM busiest)) FROM {{job_run_history}}
UNION ALL SELECT 'failed_jobs', count(*), count(*) FILTER (job_id IN (FROM busiest)) FROM {{failed_jobs}}
UNION ALL SELECT 'job_sla', count(*), count(*) FILTER (job_id IN (FROM busiest)) FROM {{job_sla}}
UNION ALL SELECT 'job_task_list', count(*), count(*) FILTER (job_id IN (FROM busiest)) FROM {{job_task_list}}
UNION ALL SELECT 'job_schedule', count(*), count(*) FILTER (job_id IN (FROM busiest)) FROM {{job_schedule}}
UNION ALL SELECT 'job_lineage', count(*), count(*) FILTER (job_id IN (FROM busiest)) FROM {{job_lineage}}
