-- Lines, revenue and profit per year and pair of levels, each flat row once per pair.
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
),
steps AS (
    SELECT year(lo_orderdate) AS year, lo_revenue, lo_revenue - lo_supplycost AS profit,
           unnest([{level: 'all', value: 'all'}, {level: 'region', value: c_region},
                   {level: 'nation', value: c_nation}, {level: 'city', value: c_city}]) AS customer,
           [{level: 'all', value: 'all'}, {level: 'mfgr', value: p_mfgr},
            {level: 'category', value: p_category}, {level: 'brand', value: p_brand}] AS parts
    FROM flat
),
pairs AS (SELECT *, unnest(parts) AS part FROM steps)
SELECT year, customer.level AS customer_level, customer.value AS customer_value, part.level AS part_level,
       part.value AS part_value, count(*) AS line_count, sum(lo_revenue)::BIGINT AS revenue, sum(profit)::BIGINT AS profit
FROM pairs
GROUP BY ALL
