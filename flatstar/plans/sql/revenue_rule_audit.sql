-- Lines whose stored revenue differs from price less the discount percentage.
SELECT lo_orderkey, lo_linenumber, lo_extendedprice, lo_discount, lo_revenue,
       CAST(trunc(CAST(lo_extendedprice AS HUGEINT) * (100 - lo_discount) / 100) AS BIGINT) AS expected_revenue
FROM lineorder
WHERE CAST(trunc(CAST(lo_extendedprice AS HUGEINT) * (100 - lo_discount) / 100) AS BIGINT) IS DISTINCT FROM lo_revenue
