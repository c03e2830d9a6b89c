-- Mean duration per saved test and query, as a 32-bit float.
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
SELECT table_name, test_name, query_name, CAST(AVG(duration_ms) AS FLOAT) AS mean_ms FROM saved GROUP BY 1, 2, 3
