-- The flat rows: the fact table inner-joined to its three dimensions.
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
SELECT * FROM flat
