WITH uses AS (SELECT *, count(*) OVER (PARTITION BY job_id) AS size FROM {{views/footprints}} QUALIFY size >= 2)
SELECT a.job_id AS job_a, b.job_id AS job_b, count(*) AS shared_items,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM uses a JOIN uses b USING (access, table_name)
WHERE a.job_id < b.job_id
GROUP BY a.job_id, b.job_id, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
