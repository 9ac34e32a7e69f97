SELECT coalesce(c.creator, 'Unknown') AS creator, count(DISTINCT job_id) AS job_count,
       count(DISTINCT job_id) FILTER (failed) AS failing_jobs, count(failed) AS outcomes,
       count(*) FILTER (failed) AS failures, sum(greatest(run_duration_seconds, 0))::BIGINT AS run_seconds,
       failures / nullif(outcomes, 0) AS failure_rate
FROM (SELECT job_id FROM jobs UNION SELECT job_id FROM job_run_timeline)
LEFT JOIN {{job_creator}} c USING (job_id)
LEFT JOIN {{views/outcomes}} USING (job_id)
GROUP BY 1
