-- Per saved test: sums over queries of per-query min, mean and max durations.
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
, per_query AS (
    SELECT table_name, test_name, query_name,
           CAST(MIN(duration_ms) AS FLOAT) AS mn, CAST(AVG(duration_ms) AS FLOAT) AS av,
           CAST(MAX(duration_ms) AS FLOAT) AS mx
    FROM saved GROUP BY 1, 2, 3
)
SELECT table_name, test_name, SUM(CAST(mn AS DOUBLE)) AS total_min_ms,
       SUM(CAST(av AS DOUBLE)) AS total_avg_ms, SUM(CAST(mx AS DOUBLE)) AS total_max_ms
FROM per_query GROUP BY 1, 2
