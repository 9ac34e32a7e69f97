SELECT table_name, origin AS root_table, hops
FROM {{views/table_distances}}
WHERE hops > 0 AND origin NOT IN (SELECT dst FROM {{views/table_edges}})
