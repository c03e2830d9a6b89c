-- Order lines stored more than once: copies and distinct versions (NULLs equal).
WITH versions AS (
    SELECT lo_orderkey, lo_linenumber, lo_custkey, lo_partkey, lo_suppkey, lo_orderdate, lo_orderpriority, lo_shippriority, lo_quantity, lo_extendedprice, lo_ordtotalprice, lo_discount, lo_revenue, lo_supplycost, lo_tax, lo_commitdate, lo_shipmode, COUNT(*) AS n
    FROM lineorder
    GROUP BY ALL
)
SELECT lo_orderkey, lo_linenumber, CAST(SUM(n) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS versions
FROM versions
GROUP BY lo_orderkey, lo_linenumber
HAVING SUM(n) > 1
