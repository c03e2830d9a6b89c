-- Rows that the fact table holds more or less often once the delivered lines are merged in.
WITH fields AS (
    SELECT file_name, byte_offset, arrived_at,
           list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"|[^,"]*),', 1), lambda x:
               CASE WHEN x = '' THEN NULL WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS v
    FROM lineorder_files
),
delivered AS (
    SELECT file_name, byte_offset, arrived_at,
           v[1]::BIGINT AS lo_orderkey,
           v[2]::SMALLINT AS lo_linenumber,
           v[3]::BIGINT AS lo_custkey,
           v[4]::BIGINT AS lo_partkey,
           v[5]::BIGINT AS lo_suppkey,
           v[6]::DATE AS lo_orderdate,
           v[7]::VARCHAR AS lo_orderpriority,
           v[8]::SMALLINT AS lo_shippriority,
           v[9]::SMALLINT AS lo_quantity,
           v[10]::BIGINT AS lo_extendedprice,
           v[11]::BIGINT AS lo_ordtotalprice,
           v[12]::SMALLINT AS lo_discount,
           v[13]::BIGINT AS lo_revenue,
           v[14]::BIGINT AS lo_supplycost,
           v[15]::SMALLINT AS lo_tax,
           v[16]::DATE AS lo_commitdate,
           v[17]::VARCHAR AS lo_shipmode
    FROM fields
),
latest AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (PARTITION BY lo_orderkey, lo_linenumber
                               ORDER BY arrived_at DESC, file_name DESC, byte_offset DESC) = 1
),
merged AS (
    SELECT lo_orderkey, lo_linenumber, lo_custkey, lo_partkey, lo_suppkey, lo_orderdate,
       lo_orderpriority, lo_shippriority, lo_quantity, lo_extendedprice, lo_ordtotalprice,
       lo_discount, lo_revenue, lo_supplycost, lo_tax, lo_commitdate, lo_shipmode
    FROM lineorder AS l
    WHERE NOT EXISTS (FROM latest AS d WHERE d.lo_orderkey = l.lo_orderkey AND d.lo_linenumber = l.lo_linenumber)
    UNION ALL
    SELECT lo_orderkey, lo_linenumber, lo_custkey, lo_partkey, lo_suppkey, lo_orderdate,
       lo_orderpriority, lo_shippriority, lo_quantity, lo_extendedprice, lo_ordtotalprice,
       lo_discount, lo_revenue, lo_supplycost, lo_tax, lo_commitdate, lo_shipmode
    FROM latest
),
sides AS (
    SELECT lo_orderkey, lo_linenumber, lo_custkey, lo_partkey, lo_suppkey, lo_orderdate, lo_orderpriority, lo_shippriority,
           lo_quantity, lo_extendedprice, lo_ordtotalprice, lo_discount, lo_revenue, lo_supplycost, lo_tax, lo_commitdate, lo_shipmode, -1 AS n FROM lineorder
    UNION ALL
    SELECT lo_orderkey, lo_linenumber, lo_custkey, lo_partkey, lo_suppkey, lo_orderdate, lo_orderpriority, lo_shippriority,
           lo_quantity, lo_extendedprice, lo_ordtotalprice, lo_discount, lo_revenue, lo_supplycost, lo_tax, lo_commitdate, lo_shipmode, 1 FROM merged
),
counted AS (
    SELECT lo_orderkey, lo_linenumber, lo_custkey, lo_partkey, lo_suppkey, lo_orderdate, lo_orderpriority, lo_shippriority,
           lo_quantity, lo_extendedprice, lo_ordtotalprice, lo_discount, lo_revenue, lo_supplycost, lo_tax, lo_commitdate, lo_shipmode, sum(n) AS more
    FROM sides GROUP BY ALL
)
SELECT CASE WHEN more > 0 THEN 'added' ELSE 'removed' END AS change, abs(more)::BIGINT AS copies,
       EXISTS (FROM lineorder AS l WHERE l.lo_orderkey = c.lo_orderkey AND l.lo_linenumber = c.lo_linenumber)
       AND EXISTS (FROM merged AS m WHERE m.lo_orderkey = c.lo_orderkey AND m.lo_linenumber = c.lo_linenumber) AS restated,
       lo_orderkey, lo_linenumber, lo_custkey, lo_partkey, lo_suppkey, lo_orderdate, lo_orderpriority, lo_shippriority,
           lo_quantity, lo_extendedprice, lo_ordtotalprice, lo_discount, lo_revenue, lo_supplycost, lo_tax, lo_commitdate, lo_shipmode
FROM counted AS c WHERE more <> 0
