-- One line per save: times, rows, queries logged, completeness and whether a later save replaced it.
WITH saves AS (
    SELECT run_id, table_name, test_name, MIN(created_at) AS started_at, MAX(created_at) AS finished_at,
           CAST(COUNT(*) AS BIGINT) AS log_rows, CAST(COUNT(DISTINCT query_name) AS BIGINT) AS queries_logged,
           COUNT(DISTINCT CASE WHEN query_name IN ('Query 1.1','Query 1.2','Query 1.3','Query 2.1','Query 2.2',
               'Query 2.3','Query 3.1','Query 3.2','Query 3.3','Query 3.4','Query 4.1','Query 4.2','Query 4.3')
               THEN query_name END) = 13 AS complete
    FROM bench_runs GROUP BY 1, 2, 3
)
SELECT run_id, table_name, test_name, started_at, finished_at, log_rows, queries_logged, complete,
       EXISTS (SELECT 1 FROM saves o WHERE o.table_name = s.table_name AND o.test_name = s.test_name
               AND (o.started_at > s.started_at OR (o.started_at = s.started_at AND o.run_id > s.run_id))) AS superseded
FROM saves s
