WITH reach AS {{views/table_distances}}
SELECT there.origin AS table_name, min(there.table_name) AS cycle_group, count(*) AS group_size
FROM reach there JOIN reach back ON back.origin = there.table_name AND back.table_name = there.origin
GROUP BY there.origin
HAVING count(*) > 1
