-- Per flight query: flat rows passing its filter, and rows it returns (one for
-- an ungrouped query, else its number of distinct groups, NULL keys included).
WITH flat AS (
    SELECT l.lo_orderkey, l.lo_linenumber, l.lo_custkey, l.lo_partkey, l.lo_suppkey,
           l.lo_orderdate, l.lo_orderpriority, l.lo_shippriority, l.lo_quantity,
           l.lo_extendedprice, l.lo_ordtotalprice, l.lo_discount, l.lo_revenue,
           l.lo_supplycost, l.lo_tax, l.lo_commitdate, l.lo_shipmode,
           c.c_name, c.c_address, c.c_city, c.c_nation, c.c_region, c.c_phone, c.c_mktsegment,
           s.s_name, s.s_address, s.s_city, s.s_nation, s.s_region, s.s_phone,
           p.p_name, p.p_mfgr, p.p_category, p.p_brand, p.p_color, p.p_type, p.p_size,
           p.p_container
    FROM lineorder AS l
    JOIN customers AS c ON c.c_custkey = l.lo_custkey
    JOIN suppliers AS s ON s.s_suppkey = l.lo_suppkey
    JOIN parts AS p ON p.p_partkey = l.lo_partkey
)
SELECT query_name, CAST(matching_rows AS BIGINT) AS matching_rows,
       CAST(result_rows AS BIGINT) AS result_rows
FROM (
SELECT 'Query 1.1' AS query_name,
       (SELECT COUNT(*) FROM flat WHERE lo_orderdate >= DATE '1993-01-01' AND lo_orderdate < DATE '1994-01-01' AND lo_discount BETWEEN 1 AND 3 AND lo_quantity < 25) AS matching_rows,
       1 AS result_rows
UNION ALL
SELECT 'Query 1.2' AS query_name,
       (SELECT COUNT(*) FROM flat WHERE lo_orderdate >= DATE '1994-01-01' AND lo_orderdate < DATE '1994-02-01' AND lo_discount BETWEEN 4 AND 6 AND lo_quantity BETWEEN 26 AND 35) AS matching_rows,
       1 AS result_rows
UNION ALL
SELECT 'Query 1.3' AS query_name,
       (SELECT COUNT(*) FROM flat WHERE lo_orderdate >= DATE '1994-02-07' AND lo_orderdate < DATE '1994-02-14' AND lo_discount BETWEEN 5 AND 7 AND lo_quantity BETWEEN 26 AND 35) AS matching_rows,
       1 AS result_rows
UNION ALL
SELECT 'Query 2.1',
       (SELECT COUNT(*) FROM flat WHERE p_category = 'MFGR#12' AND s_region = 'AMERICA'),
       (SELECT COUNT(*) FROM (SELECT DISTINCT year(lo_orderdate), p_brand FROM flat WHERE p_category = 'MFGR#12' AND s_region = 'AMERICA'))
UNION ALL
SELECT 'Query 2.2',
       (SELECT COUNT(*) FROM flat WHERE p_brand BETWEEN 'MFGR#2221' AND 'MFGR#2228' AND s_region = 'ASIA'),
       (SELECT COUNT(*) FROM (SELECT DISTINCT year(lo_orderdate), p_brand FROM flat WHERE p_brand BETWEEN 'MFGR#2221' AND 'MFGR#2228' AND s_region = 'ASIA'))
UNION ALL
SELECT 'Query 2.3',
       (SELECT COUNT(*) FROM flat WHERE p_brand = 'MFGR#2239' AND s_region = 'EUROPE'),
       (SELECT COUNT(*) FROM (SELECT DISTINCT year(lo_orderdate), p_brand FROM flat WHERE p_brand = 'MFGR#2239' AND s_region = 'EUROPE'))
UNION ALL
SELECT 'Query 3.1',
       (SELECT COUNT(*) FROM flat WHERE c_region = 'ASIA' AND s_region = 'ASIA' AND lo_orderdate >= DATE '1992-01-01' AND lo_orderdate < DATE '1998-01-01'),
       (SELECT COUNT(*) FROM (SELECT DISTINCT c_nation, s_nation, year(lo_orderdate) FROM flat WHERE c_region = 'ASIA' AND s_region = 'ASIA' AND lo_orderdate >= DATE '1992-01-01' AND lo_orderdate < DATE '1998-01-01'))
UNION ALL
SELECT 'Query 3.2',
       (SELECT COUNT(*) FROM flat WHERE c_nation = 'UNITED STATES' AND s_nation = 'UNITED STATES' AND lo_orderdate >= DATE '1992-01-01' AND lo_orderdate < DATE '1998-01-01'),
       (SELECT COUNT(*) FROM (SELECT DISTINCT c_city, s_city, year(lo_orderdate) FROM flat WHERE c_nation = 'UNITED STATES' AND s_nation = 'UNITED STATES' AND lo_orderdate >= DATE '1992-01-01' AND lo_orderdate < DATE '1998-01-01'))
UNION ALL
SELECT 'Query 3.3',
       (SELECT COUNT(*) FROM flat WHERE c_city IN ('UNITED KI1', 'UNITED KI5') AND s_city IN ('UNITED KI1', 'UNITED KI5') AND lo_orderdate >= DATE '1992-01-01' AND lo_orderdate < DATE '1998-01-01'),
       (SELECT COUNT(*) FROM (SELECT DISTINCT c_city, s_city, year(lo_orderdate) FROM flat WHERE c_city IN ('UNITED KI1', 'UNITED KI5') AND s_city IN ('UNITED KI1', 'UNITED KI5') AND lo_orderdate >= DATE '1992-01-01' AND lo_orderdate < DATE '1998-01-01'))
UNION ALL
SELECT 'Query 3.4',
       (SELECT COUNT(*) FROM flat WHERE c_city IN ('UNITED KI1', 'UNITED KI5') AND s_city IN ('UNITED KI1', 'UNITED KI5') AND lo_orderdate >= DATE '1997-12-01' AND lo_orderdate < DATE '1998-01-01'),
       (SELECT COUNT(*) FROM (SELECT DISTINCT c_city, s_city, year(lo_orderdate) FROM flat WHERE c_city IN ('UNITED KI1', 'UNITED KI5') AND s_city IN ('UNITED KI1', 'UNITED KI5') AND lo_orderdate >= DATE '1997-12-01' AND lo_orderdate < DATE '1998-01-01'))
UNION ALL
SELECT 'Query 4.1',
       (SELECT COUNT(*) FROM flat WHERE c_region = 'AMERICA' AND s_region = 'AMERICA' AND p_mfgr IN ('MFGR#1', 'MFGR#2')),
       (SELECT COUNT(*) FROM (SELECT DISTINCT year(lo_orderdate), c_nation FROM flat WHERE c_region = 'AMERICA' AND s_region = 'AMERICA' AND p_mfgr IN ('MFGR#1', 'MFGR#2')))
UNION ALL
SELECT 'Query 4.2',
       (SELECT COUNT(*) FROM flat WHERE c_region = 'AMERICA' AND s_region = 'AMERICA' AND p_mfgr IN ('MFGR#1', 'MFGR#2') AND lo_orderdate >= DATE '1997-01-01' AND lo_orderdate < DATE '1998-01-01'),
       (SELECT COUNT(*) FROM (SELECT DISTINCT year(lo_orderdate), c_nation, p_category FROM flat WHERE c_region = 'AMERICA' AND s_region = 'AMERICA' AND p_mfgr IN ('MFGR#1', 'MFGR#2') AND lo_orderdate >= DATE '1997-01-01' AND lo_orderdate < DATE '1998-01-01'))
UNION ALL
SELECT 'Query 4.3',
       (SELECT COUNT(*) FROM flat WHERE s_nation = 'UNITED STATES' AND p_category = 'MFGR#14' AND lo_orderdate >= DATE '1997-01-01' AND lo_orderdate < DATE '1998-01-01'),
       (SELECT COUNT(*) FROM (SELECT DISTINCT year(lo_orderdate), s_city, p_brand FROM flat WHERE s_nation = 'UNITED STATES' AND p_category = 'MFGR#14' AND lo_orderdate >= DATE '1997-01-01' AND lo_orderdate < DATE '1998-01-01'))
)
ORDER BY query_name
