SELECT job_id,
       row_number() OVER (
           PARTITION BY job_id
           ORDER BY period_start_time DESC, run_id DESC, result_state DESC, trigger_type DESC,
                    run_duration_seconds DESC, termination_code DESC
       ) AS run_rank,
       run_id, result_state, trigger_type, period_start_time,
       coalesce(run_duration_seconds, 0) AS duration_seconds, termination_code
FROM job_run_timeline
