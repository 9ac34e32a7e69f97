WITH RECURSIVE failed AS {{views/first_failures}},
links AS (
    SELECT upstream_job_id, downstream_job_id
    FROM {{job_dependency_edges}}
    JOIN failed a ON a.job_id = upstream_job_id
    JOIN failed b ON b.job_id = downstream_job_id
    WHERE a.first_failure_at < b.first_failure_at
),
walks AS (
    SELECT job_id, job_id AS root_job_id, first_failure_at AS root_failed_at, 0 AS hops FROM failed
    UNION
    SELECT downstream_job_id, root_job_id, root_failed_at, hops + 1 FROM walks JOIN links ON upstream_job_id = job_id
)
SELECT job_id, first_failure_at, root_job_id, hops
FROM walks JOIN failed USING (job_id)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY root_failed_at, root_job_id, hops) = 1
