WITH samples AS (
    SELECT job_id, run_duration_seconds AS took, period_start_time >= TIMESTAMP '2024-01-24' AS recent,
           max(if(recent, NULL, took)) OVER (PARTITION BY job_id) AS longest_earlier
    FROM {{views/outcomes}}
    WHERE result_state = 'SUCCEEDED' AND run_duration_seconds > 0
)
SELECT job_id, count(*) FILTER (NOT recent) AS earlier_runs, count(*) FILTER (recent) AS recent_runs,
       median(took) FILTER (NOT recent) AS earlier_median, median(took) FILTER (recent) AS recent_median,
       recent_median / earlier_median AS slowdown, count(*) FILTER (took > longest_earlier) AS record_runs
FROM samples
GROUP BY job_id
HAVING earlier_runs > 0 AND recent_runs > 0
