WITH RECURSIVE edges AS (SELECT src, dst FROM {{views/table_edges}} UNION SELECT dst, src FROM {{views/table_edges}}),
reach AS (
    SELECT DISTINCT table_name, table_name AS origin FROM {{views/accesses}}
    UNION
    SELECT dst, origin FROM reach JOIN edges ON src = table_name WHERE origin < dst
)
SELECT table_name, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach
GROUP BY table_name
