-- Per dimension: lines dropped for NULL or unknown keys, unknown keys and extra rows from repeated keys.
WITH lines AS (
    SELECT 'customer' AS dimension, lo_custkey AS k, COUNT(*) AS n FROM lineorder GROUP BY 2
    UNION ALL SELECT 'supplier', lo_suppkey, COUNT(*) FROM lineorder GROUP BY 2
    UNION ALL SELECT 'part', lo_partkey, COUNT(*) FROM lineorder GROUP BY 2
), dims AS (
    SELECT 'customer' AS dimension, c_custkey AS k, COUNT(*) AS copies FROM customers WHERE c_custkey IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'supplier', s_suppkey, COUNT(*) FROM suppliers WHERE s_suppkey IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'part', p_partkey, COUNT(*) FROM parts WHERE p_partkey IS NOT NULL GROUP BY 2
)
SELECT l.dimension,
       CAST(COALESCE(SUM(CASE WHEN l.k IS NULL THEN l.n END), 0) AS BIGINT) AS null_key_lines,
       CAST(COALESCE(SUM(CASE WHEN l.k IS NOT NULL AND d.copies IS NULL THEN l.n END), 0) AS BIGINT) AS orphan_lines,
       CAST(COUNT(CASE WHEN l.k IS NOT NULL AND d.copies IS NULL THEN 1 END) AS BIGINT) AS orphan_keys,
       CAST(COALESCE(SUM(CASE WHEN d.copies >= 2 THEN l.n * (d.copies - 1) END), 0) AS BIGINT) AS extra_rows
FROM lines l LEFT JOIN dims d ON d.dimension = l.dimension AND d.k = l.k
GROUP BY l.dimension
