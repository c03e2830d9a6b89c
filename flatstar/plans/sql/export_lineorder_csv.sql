-- One CSV line per fact row: the 17 columns, each followed by a comma; NULL
-- empty; integers base 10, dates yyyy-MM-dd; text quoted as for customers.
SELECT concat(coalesce(CAST(lo_orderkey AS VARCHAR), ''),
       ',', coalesce(CAST(lo_linenumber AS VARCHAR), ''),
       ',', coalesce(CAST(lo_custkey AS VARCHAR), ''),
       ',', coalesce(CAST(lo_partkey AS VARCHAR), ''),
       ',', coalesce(CAST(lo_suppkey AS VARCHAR), ''),
       ',', coalesce(strftime(lo_orderdate, '%Y-%m-%d'), ''),
       ',', CASE WHEN lo_orderpriority IS NULL THEN ''
                WHEN lo_orderpriority = '' OR regexp_matches(lo_orderpriority, '[,"\r\n]')
                  OR regexp_matches(lo_orderpriority, '^[ \t\n\x0B\f\r]') OR regexp_matches(lo_orderpriority, '[ \t\n\x0B\f\r]$')
                THEN '"' || replace(lo_orderpriority, '"', '""') || '"' ELSE lo_orderpriority END,
       ',', coalesce(CAST(lo_shippriority AS VARCHAR), ''),
       ',', coalesce(CAST(lo_quantity AS VARCHAR), ''),
       ',', coalesce(CAST(lo_extendedprice AS VARCHAR), ''),
       ',', coalesce(CAST(lo_ordtotalprice AS VARCHAR), ''),
       ',', coalesce(CAST(lo_discount AS VARCHAR), ''),
       ',', coalesce(CAST(lo_revenue AS VARCHAR), ''),
       ',', coalesce(CAST(lo_supplycost AS VARCHAR), ''),
       ',', coalesce(CAST(lo_tax AS VARCHAR), ''),
       ',', coalesce(strftime(lo_commitdate, '%Y-%m-%d'), ''),
       ',', CASE WHEN lo_shipmode IS NULL THEN ''
                WHEN lo_shipmode = '' OR regexp_matches(lo_shipmode, '[,"\r\n]')
                  OR regexp_matches(lo_shipmode, '^[ \t\n\x0B\f\r]') OR regexp_matches(lo_shipmode, '[ \t\n\x0B\f\r]$')
                THEN '"' || replace(lo_shipmode, '"', '""') || '"' ELSE lo_shipmode END,
       ',') AS line
FROM lineorder
