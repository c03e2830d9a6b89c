-- Per table and query: each saved test's mean against the mean of the test named exactly 'baseline'.
WITH saves AS (
    SELECT run_id, table_name, test_name, MIN(created_at) AS started_at
    FROM bench_runs GROUP BY 1, 2, 3
), latest AS (
    SELECT run_id, table_name, test_name FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name, test_name
                                     ORDER BY started_at DESC, run_id DESC) AS rn
        FROM saves) WHERE rn = 1
), saved AS (
    SELECT b.* FROM bench_runs b
    JOIN latest l ON l.run_id = b.run_id AND l.table_name = b.table_name AND l.test_name = b.test_name
)
, means AS (
    SELECT table_name, test_name, query_name, CAST(AVG(duration_ms) AS FLOAT) AS mean_ms FROM saved GROUP BY 1, 2, 3
)
SELECT t.table_name, t.test_name, t.query_name, b.mean_ms AS baseline_ms, t.mean_ms AS test_ms,
       CASE WHEN b.mean_ms <> 0 THEN CAST(t.mean_ms AS DOUBLE) / CAST(b.mean_ms AS DOUBLE) END AS ratio
FROM means t JOIN means b ON b.table_name = t.table_name AND b.query_name = t.query_name AND b.test_name = 'baseline'
WHERE t.test_name <> 'baseline'
