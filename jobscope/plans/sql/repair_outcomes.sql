WITH outcomes AS {{views/outcomes}}
SELECT f.job_id, count(DISTINCT f.run_id) AS failed_runs, count(DISTINCT later.run_id) AS retried_runs,
       count(DISTINCT later.run_id) FILTER (later.result_state = 'SUCCEEDED') AS recovered_runs,
       recovered_runs / nullif(retried_runs, 0) AS recovery_rate
FROM outcomes f
LEFT JOIN outcomes later
  ON later.job_id = f.job_id AND later.run_id = f.run_id AND later.period_start_time > f.period_start_time
WHERE f.failed
GROUP BY f.job_id
