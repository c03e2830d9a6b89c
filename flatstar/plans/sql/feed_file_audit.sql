-- Per landed file: arrival (the latest of its rows), lines, good lines under
-- the feed load's rules (the line parser of load_lineorder_quarantine), bad
-- lines, whether it is a re-delivery, and whether some file whose name
-- (.retry removed) sorts after its own arrived strictly earlier.
WITH feed AS (
    SELECT file_name, arrived_at, regexp_replace(line, '\r$', '') AS line
    FROM lineorder_feed
),
fields AS (
    SELECT file_name, arrived_at, line, regexp_full_match(line, '("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),') AS shaped,
           regexp_extract(line, '^("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),("(?:[^"]|"")*"|[^,"]*),$', ['lo_orderkey', 'lo_linenumber', 'lo_custkey', 'lo_partkey', 'lo_suppkey', 'lo_orderdate', 'lo_orderpriority', 'lo_shippriority', 'lo_quantity', 'lo_extendedprice', 'lo_ordtotalprice', 'lo_discount', 'lo_revenue', 'lo_supplycost', 'lo_tax', 'lo_commitdate', 'lo_shipmode']) AS f
    FROM feed
),
verdicts AS (
    SELECT file_name, arrived_at,
           shaped AND (f.lo_orderkey = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_orderkey, '"') THEN replace(f.lo_orderkey[2:-2], '""', '"') ELSE f.lo_orderkey END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_orderkey, '"') THEN replace(f.lo_orderkey[2:-2], '""', '"') ELSE f.lo_orderkey END) AS BIGINT) IS NOT NULL))
      AND (f.lo_linenumber = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_linenumber, '"') THEN replace(f.lo_linenumber[2:-2], '""', '"') ELSE f.lo_linenumber END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_linenumber, '"') THEN replace(f.lo_linenumber[2:-2], '""', '"') ELSE f.lo_linenumber END) AS SMALLINT) IS NOT NULL))
      AND (f.lo_custkey = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_custkey, '"') THEN replace(f.lo_custkey[2:-2], '""', '"') ELSE f.lo_custkey END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_custkey, '"') THEN replace(f.lo_custkey[2:-2], '""', '"') ELSE f.lo_custkey END) AS BIGINT) IS NOT NULL))
      AND (f.lo_partkey = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_partkey, '"') THEN replace(f.lo_partkey[2:-2], '""', '"') ELSE f.lo_partkey END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_partkey, '"') THEN replace(f.lo_partkey[2:-2], '""', '"') ELSE f.lo_partkey END) AS BIGINT) IS NOT NULL))
      AND (f.lo_suppkey = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_suppkey, '"') THEN replace(f.lo_suppkey[2:-2], '""', '"') ELSE f.lo_suppkey END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_suppkey, '"') THEN replace(f.lo_suppkey[2:-2], '""', '"') ELSE f.lo_suppkey END) AS BIGINT) IS NOT NULL))
      AND (f.lo_orderdate = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_orderdate, '"') THEN replace(f.lo_orderdate[2:-2], '""', '"') ELSE f.lo_orderdate END), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime((CASE WHEN starts_with(f.lo_orderdate, '"') THEN replace(f.lo_orderdate[2:-2], '""', '"') ELSE f.lo_orderdate END), '%Y-%m-%d') IS NOT NULL))
      AND (f.lo_shippriority = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_shippriority, '"') THEN replace(f.lo_shippriority[2:-2], '""', '"') ELSE f.lo_shippriority END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_shippriority, '"') THEN replace(f.lo_shippriority[2:-2], '""', '"') ELSE f.lo_shippriority END) AS SMALLINT) IS NOT NULL))
      AND (f.lo_quantity = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_quantity, '"') THEN replace(f.lo_quantity[2:-2], '""', '"') ELSE f.lo_quantity END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_quantity, '"') THEN replace(f.lo_quantity[2:-2], '""', '"') ELSE f.lo_quantity END) AS SMALLINT) IS NOT NULL))
      AND (f.lo_extendedprice = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_extendedprice, '"') THEN replace(f.lo_extendedprice[2:-2], '""', '"') ELSE f.lo_extendedprice END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_extendedprice, '"') THEN replace(f.lo_extendedprice[2:-2], '""', '"') ELSE f.lo_extendedprice END) AS BIGINT) IS NOT NULL))
      AND (f.lo_ordtotalprice = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_ordtotalprice, '"') THEN replace(f.lo_ordtotalprice[2:-2], '""', '"') ELSE f.lo_ordtotalprice END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_ordtotalprice, '"') THEN replace(f.lo_ordtotalprice[2:-2], '""', '"') ELSE f.lo_ordtotalprice END) AS BIGINT) IS NOT NULL))
      AND (f.lo_discount = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_discount, '"') THEN replace(f.lo_discount[2:-2], '""', '"') ELSE f.lo_discount END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_discount, '"') THEN replace(f.lo_discount[2:-2], '""', '"') ELSE f.lo_discount END) AS SMALLINT) IS NOT NULL))
      AND (f.lo_revenue = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_revenue, '"') THEN replace(f.lo_revenue[2:-2], '""', '"') ELSE f.lo_revenue END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_revenue, '"') THEN replace(f.lo_revenue[2:-2], '""', '"') ELSE f.lo_revenue END) AS BIGINT) IS NOT NULL))
      AND (f.lo_supplycost = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_supplycost, '"') THEN replace(f.lo_supplycost[2:-2], '""', '"') ELSE f.lo_supplycost END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_supplycost, '"') THEN replace(f.lo_supplycost[2:-2], '""', '"') ELSE f.lo_supplycost END) AS BIGINT) IS NOT NULL))
      AND (f.lo_tax = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_tax, '"') THEN replace(f.lo_tax[2:-2], '""', '"') ELSE f.lo_tax END), '[+-]?[0-9]+') AND TRY_CAST((CASE WHEN starts_with(f.lo_tax, '"') THEN replace(f.lo_tax[2:-2], '""', '"') ELSE f.lo_tax END) AS SMALLINT) IS NOT NULL))
      AND (f.lo_commitdate = '' OR (regexp_full_match((CASE WHEN starts_with(f.lo_commitdate, '"') THEN replace(f.lo_commitdate[2:-2], '""', '"') ELSE f.lo_commitdate END), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime((CASE WHEN starts_with(f.lo_commitdate, '"') THEN replace(f.lo_commitdate[2:-2], '""', '"') ELSE f.lo_commitdate END), '%Y-%m-%d') IS NOT NULL)) AS good
    FROM fields
),
files AS (
    SELECT file_name, max(arrived_at) AS arrived_at, COUNT(*) AS lines,
           COUNT(*) FILTER (WHERE good) AS good_lines,
           regexp_replace(file_name, '\.retry$', '') AS base
    FROM verdicts
    GROUP BY file_name
)
SELECT a.file_name, a.arrived_at, CAST(a.lines AS BIGINT) AS lines,
       CAST(a.good_lines AS BIGINT) AS good_lines,
       CAST(a.lines - a.good_lines AS BIGINT) AS bad_lines,
       ends_with(a.file_name, '.retry') AS retry,
       EXISTS (SELECT 1 FROM files AS b WHERE b.base > a.base AND b.arrived_at < a.arrived_at) AS late
FROM files AS a
