SELECT job_id, count(*) AS outcomes, count(*) FILTER (failed) AS failures, failures / outcomes AS failure_rate,
       count(*) FILTER (failed <> had_failed) AS flips, max(period_start_time) FILTER (failed) AS last_failure_at,
       rank() OVER (ORDER BY count(*) FILTER (failed) DESC) AS failure_rank
FROM (
    SELECT *, lag(failed) OVER (PARTITION BY job_id ORDER BY period_start_time, run_id, failed DESC) AS had_failed
    FROM {{views/outcomes}}
)
GROUP BY job_id
