WITH uses AS (
    SELECT *, coalesce(nullif(created_by, ''), 'Unknown') AS user_name, string_split(table_name, '.') AS parts,
           if(len(parts) = 3, parts[1], '(other)') AS catalog_name,
               if(len(parts) = 3, parts[2], '(other)') AS schema_name
    FROM {{views/accesses}}
)
SELECT user_name,
       CASE grouping(catalog_name, schema_name) WHEN 0 THEN 'schema' WHEN 1 THEN 'catalog' ELSE 'user' END AS grain,
       catalog_name, schema_name,
       count(DISTINCT table_name) FILTER (access = 'read') AS tables_read,
       count(DISTINCT table_name) FILTER (access = 'write') AS tables_written,
       count(DISTINCT event_date) AS active_days
FROM uses
GROUP BY user_name, ROLLUP (catalog_name, schema_name)
