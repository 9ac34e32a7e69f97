WITH RECURSIVE edges AS {{views/table_edges}},
distances (origin, table_name, hops) USING KEY (origin, table_name) AS (
    SELECT DISTINCT table_name, table_name, 0 FROM {{views/accesses}}
    UNION ALL
    SELECT DISTINCT d.origin, e.dst, d.hops + 1
    FROM distances d JOIN edges e ON e.src = d.table_name
    WHERE NOT EXISTS (FROM recurring.distances seen WHERE seen.origin = d.origin AND seen.table_name = e.dst)
)
SELECT * FROM distances
