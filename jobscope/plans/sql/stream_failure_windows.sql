SELECT date_trunc('hour', period_start_time) + to_hours(ahead) AS window_end, count(*) AS outcomes,
       count(*) FILTER (failed) AS failures, count(DISTINCT job_id) FILTER (failed) AS failing_jobs
FROM (SELECT *, unnest(range(1, 25)) AS ahead FROM {{views/outcomes}})
GROUP BY window_end
