-- Rows, NULLs, minimum and maximum per column of the four star tables.
SELECT 'lineorder' AS table_name, 'lo_orderkey' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_orderkey) AS BIGINT) AS null_count, CAST(MIN(lo_orderkey) AS VARCHAR) AS min_value, CAST(MAX(lo_orderkey) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_linenumber' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_linenumber) AS BIGINT) AS null_count, CAST(MIN(lo_linenumber) AS VARCHAR) AS min_value, CAST(MAX(lo_linenumber) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_custkey' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_custkey) AS BIGINT) AS null_count, CAST(MIN(lo_custkey) AS VARCHAR) AS min_value, CAST(MAX(lo_custkey) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_partkey' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_partkey) AS BIGINT) AS null_count, CAST(MIN(lo_partkey) AS VARCHAR) AS min_value, CAST(MAX(lo_partkey) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_suppkey' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_suppkey) AS BIGINT) AS null_count, CAST(MIN(lo_suppkey) AS VARCHAR) AS min_value, CAST(MAX(lo_suppkey) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_orderdate' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_orderdate) AS BIGINT) AS null_count, CAST(MIN(lo_orderdate) AS VARCHAR) AS min_value, CAST(MAX(lo_orderdate) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_orderpriority' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_orderpriority) AS BIGINT) AS null_count, CAST(MIN(lo_orderpriority) AS VARCHAR) AS min_value, CAST(MAX(lo_orderpriority) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_shippriority' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_shippriority) AS BIGINT) AS null_count, CAST(MIN(lo_shippriority) AS VARCHAR) AS min_value, CAST(MAX(lo_shippriority) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_quantity' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_quantity) AS BIGINT) AS null_count, CAST(MIN(lo_quantity) AS VARCHAR) AS min_value, CAST(MAX(lo_quantity) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_extendedprice' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_extendedprice) AS BIGINT) AS null_count, CAST(MIN(lo_extendedprice) AS VARCHAR) AS min_value, CAST(MAX(lo_extendedprice) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_ordtotalprice' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_ordtotalprice) AS BIGINT) AS null_count, CAST(MIN(lo_ordtotalprice) AS VARCHAR) AS min_value, CAST(MAX(lo_ordtotalprice) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_discount' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_discount) AS BIGINT) AS null_count, CAST(MIN(lo_discount) AS VARCHAR) AS min_value, CAST(MAX(lo_discount) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_revenue' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_revenue) AS BIGINT) AS null_count, CAST(MIN(lo_revenue) AS VARCHAR) AS min_value, CAST(MAX(lo_revenue) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_supplycost' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_supplycost) AS BIGINT) AS null_count, CAST(MIN(lo_supplycost) AS VARCHAR) AS min_value, CAST(MAX(lo_supplycost) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_tax' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_tax) AS BIGINT) AS null_count, CAST(MIN(lo_tax) AS VARCHAR) AS min_value, CAST(MAX(lo_tax) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_commitdate' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_commitdate) AS BIGINT) AS null_count, CAST(MIN(lo_commitdate) AS VARCHAR) AS min_value, CAST(MAX(lo_commitdate) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_shipmode' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_shipmode) AS BIGINT) AS null_count, CAST(MIN(lo_shipmode) AS VARCHAR) AS min_value, CAST(MAX(lo_shipmode) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'lineorder' AS table_name, 'lo_trailing' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(lo_trailing) AS BIGINT) AS null_count, CAST(MIN(lo_trailing) AS VARCHAR) AS min_value, CAST(MAX(lo_trailing) AS VARCHAR) AS max_value FROM lineorder
UNION ALL
SELECT 'customers' AS table_name, 'c_custkey' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(c_custkey) AS BIGINT) AS null_count, CAST(MIN(c_custkey) AS VARCHAR) AS min_value, CAST(MAX(c_custkey) AS VARCHAR) AS max_value FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'c_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(c_name) AS BIGINT) AS null_count, CAST(MIN(c_name) AS VARCHAR) AS min_value, CAST(MAX(c_name) AS VARCHAR) AS max_value FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'c_address' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(c_address) AS BIGINT) AS null_count, CAST(MIN(c_address) AS VARCHAR) AS min_value, CAST(MAX(c_address) AS VARCHAR) AS max_value FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'c_city' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(c_city) AS BIGINT) AS null_count, CAST(MIN(c_city) AS VARCHAR) AS min_value, CAST(MAX(c_city) AS VARCHAR) AS max_value FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'c_nation' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(c_nation) AS BIGINT) AS null_count, CAST(MIN(c_nation) AS VARCHAR) AS min_value, CAST(MAX(c_nation) AS VARCHAR) AS max_value FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'c_region' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(c_region) AS BIGINT) AS null_count, CAST(MIN(c_region) AS VARCHAR) AS min_value, CAST(MAX(c_region) AS VARCHAR) AS max_value FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'c_phone' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(c_phone) AS BIGINT) AS null_count, CAST(MIN(c_phone) AS VARCHAR) AS min_value, CAST(MAX(c_phone) AS VARCHAR) AS max_value FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'c_mktsegment' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(c_mktsegment) AS BIGINT) AS null_count, CAST(MIN(c_mktsegment) AS VARCHAR) AS min_value, CAST(MAX(c_mktsegment) AS VARCHAR) AS max_value FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'c_trailing' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(c_trailing) AS BIGINT) AS null_count, CAST(MIN(c_trailing) AS VARCHAR) AS min_value, CAST(MAX(c_trailing) AS VARCHAR) AS max_value FROM customers
UNION ALL
SELECT 'suppliers' AS table_name, 's_suppkey' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(s_suppkey) AS BIGINT) AS null_count, CAST(MIN(s_suppkey) AS VARCHAR) AS min_value, CAST(MAX(s_suppkey) AS VARCHAR) AS max_value FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 's_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(s_name) AS BIGINT) AS null_count, CAST(MIN(s_name) AS VARCHAR) AS min_value, CAST(MAX(s_name) AS VARCHAR) AS max_value FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 's_address' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(s_address) AS BIGINT) AS null_count, CAST(MIN(s_address) AS VARCHAR) AS min_value, CAST(MAX(s_address) AS VARCHAR) AS max_value FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 's_city' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(s_city) AS BIGINT) AS null_count, CAST(MIN(s_city) AS VARCHAR) AS min_value, CAST(MAX(s_city) AS VARCHAR) AS max_value FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 's_nation' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(s_nation) AS BIGINT) AS null_count, CAST(MIN(s_nation) AS VARCHAR) AS min_value, CAST(MAX(s_nation) AS VARCHAR) AS max_value FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 's_region' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(s_region) AS BIGINT) AS null_count, CAST(MIN(s_region) AS VARCHAR) AS min_value, CAST(MAX(s_region) AS VARCHAR) AS max_value FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 's_phone' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(s_phone) AS BIGINT) AS null_count, CAST(MIN(s_phone) AS VARCHAR) AS min_value, CAST(MAX(s_phone) AS VARCHAR) AS max_value FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 's_trailing' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(s_trailing) AS BIGINT) AS null_count, CAST(MIN(s_trailing) AS VARCHAR) AS min_value, CAST(MAX(s_trailing) AS VARCHAR) AS max_value FROM suppliers
UNION ALL
SELECT 'parts' AS table_name, 'p_partkey' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(p_partkey) AS BIGINT) AS null_count, CAST(MIN(p_partkey) AS VARCHAR) AS min_value, CAST(MAX(p_partkey) AS VARCHAR) AS max_value FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'p_name' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(p_name) AS BIGINT) AS null_count, CAST(MIN(p_name) AS VARCHAR) AS min_value, CAST(MAX(p_name) AS VARCHAR) AS max_value FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'p_mfgr' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(p_mfgr) AS BIGINT) AS null_count, CAST(MIN(p_mfgr) AS VARCHAR) AS min_value, CAST(MAX(p_mfgr) AS VARCHAR) AS max_value FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'p_category' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(p_category) AS BIGINT) AS null_count, CAST(MIN(p_category) AS VARCHAR) AS min_value, CAST(MAX(p_category) AS VARCHAR) AS max_value FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'p_brand' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(p_brand) AS BIGINT) AS null_count, CAST(MIN(p_brand) AS VARCHAR) AS min_value, CAST(MAX(p_brand) AS VARCHAR) AS max_value FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'p_color' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(p_color) AS BIGINT) AS null_count, CAST(MIN(p_color) AS VARCHAR) AS min_value, CAST(MAX(p_color) AS VARCHAR) AS max_value FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'p_type' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(p_type) AS BIGINT) AS null_count, CAST(MIN(p_type) AS VARCHAR) AS min_value, CAST(MAX(p_type) AS VARCHAR) AS max_value FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'p_size' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(p_size) AS BIGINT) AS null_count, CAST(MIN(p_size) AS VARCHAR) AS min_value, CAST(MAX(p_size) AS VARCHAR) AS max_value FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'p_container' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(p_container) AS BIGINT) AS null_count, CAST(MIN(p_container) AS VARCHAR) AS min_value, CAST(MAX(p_container) AS VARCHAR) AS max_value FROM parts
UNION ALL
SELECT 'parts' AS table_name, 'p_trailing' AS column_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(p_trailing) AS BIGINT) AS null_count, CAST(MIN(p_trailing) AS VARCHAR) AS min_value, CAST(MAX(p_trailing) AS VARCHAR) AS max_value FROM parts
