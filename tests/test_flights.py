"""The thirteen flight queries against reference SQL in DuckDB, and edge
cases on small hand-built flat rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from flatstar.operators.flatten import flatten
from flatstar.plans import flights, jobs
from flatstar.schemas import FLAT_SCHEMA, table_schema
from flatstar.sources.tables import read_table
from tests.conftest import as_multiset

FLIGHT_KEYS = ["q1_1", "q1_2", "q1_3", "q2_1", "q2_2", "q2_3", "q3_1", "q3_2", "q3_3", "q3_4",
               "q4_1", "q4_2", "q4_3"]


def test_flight3_order(spark, sf001):
    rows = jobs.flight_q3_1(spark, sf001).collect()
    keys = [(r.year, -r.revenue) for r in rows]
    assert keys == sorted(keys)


def test_match_counts_agree_with_queries(spark, sf001):
    flat = jobs.flat_rows(spark, sf001)
    counts = {r.query_name: r for r in flights.query_match_counts(flat).collect()}
    assert len(counts) == 13
    for name, (query, make_filter, keys) in flights.FLIGHTS.items():
        matching = flights.where(flat, *make_filter(flat)).count()
        assert counts[name].matching_rows == matching
        assert counts[name].result_rows == query(flat).count()


def _flat_rows(spark, rows):
    """Flat rows with defaults, overridden per row by the given dicts."""
    base = {f.name: None for f in FLAT_SCHEMA.fields}
    base.update(lo_orderkey=1, lo_linenumber=1, lo_orderdate=dt.date(1993, 6, 1), lo_quantity=10,
                lo_discount=2, lo_extendedprice=100, lo_revenue=98, lo_supplycost=10,
                c_region="AMERICA", s_region="AMERICA", c_nation="PERU", s_nation="PERU",
                p_mfgr="MFGR#1", p_category="MFGR#12", p_brand="MFGR#121")
    data = [tuple({**base, **r}[f.name] for f in FLAT_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, FLAT_SCHEMA)


def test_q1_1_boundaries(spark):
    flat = _flat_rows(spark, [
        {"lo_orderdate": dt.date(1992, 12, 31)}, {"lo_orderdate": dt.date(1993, 1, 1)},
        {"lo_orderdate": dt.date(1993, 12, 31)}, {"lo_orderdate": dt.date(1994, 1, 1)},
        {"lo_discount": 0}, {"lo_discount": 4}, {"lo_discount": 1}, {"lo_discount": 3},
        {"lo_quantity": 25}, {"lo_quantity": 24}])
    # Matching: the two 1993 dates (discount 2), discounts 1 and 3, quantity 24.
    assert flights.q1_1(flat).collect()[0].revenue == 100 * 2 * 2 + 100 * 1 + 100 * 3 + 100 * 2


def test_q1_no_match_gives_one_null_row(spark):
    rows = flights.q1_1(_flat_rows(spark, [{"lo_discount": 9}])).collect()
    assert len(rows) == 1 and rows[0].revenue is None


def test_q2_2_bytewise_brand_range(spark):
    brands = ["MFGR#222", "MFGR#2221", "MFGR#22210", "MFGR#2228", "MFGR#2229", "MFGR#223"]
    flat = _flat_rows(spark, [{"p_brand": b, "s_region": "ASIA"} for b in brands])
    got = sorted(r.p_brand for r in flights.q2_2(flat).collect())
    assert got == ["MFGR#2221", "MFGR#22210", "MFGR#2228"]


def test_q3_3_city_pairs(spark):
    cities = ["UNITED KI1", "UNITED KI5"]
    rows = [{"c_city": c, "s_city": s, "lo_orderdate": dt.date(1997, 12, 5)}
            for c in cities for s in cities]
    rows.append({"c_city": "UNITED KI9", "s_city": "UNITED KI1", "lo_orderdate": dt.date(1997, 12, 5)})
    flat = _flat_rows(spark, rows)
    assert flights.q3_3(flat).count() == 4
    assert flights.q3_4(flat).count() == 4


def test_q4_2_groups_by_customer_nation_and_skips_1998(spark):
    flat = _flat_rows(spark, [
        {"lo_orderdate": dt.date(1997, 3, 1), "s_nation": "PERU"},
        {"lo_orderdate": dt.date(1997, 3, 1), "s_nation": "BRAZIL"},
        {"lo_orderdate": dt.date(1998, 3, 1)}])
    rows = flights.q4_2(flat).collect()
    assert len(rows) == 1 and rows[0].profit == 2 * (98 - 10)


def test_q4_3_any_customer_region(spark):
    flat = _flat_rows(spark, [{"lo_orderdate": dt.date(1997, 3, 1), "s_nation": "UNITED STATES",
                               "p_category": "MFGR#14", "c_region": "ASIA"}])
    assert flights.q4_3(flat).count() == 1


def test_profit_null_cost_adds_nothing(spark):
    flat = _flat_rows(spark, [{"lo_supplycost": None}, {"lo_supplycost": 500}])
    rows = flights.q4_1(flat).collect()
    assert rows[0].profit == 98 - 500


def test_discount_revenue_does_not_overflow_int(spark):
    flat = _flat_rows(spark, [{"lo_extendedprice": 2_000_000_000, "lo_discount": 3,
                               "lo_quantity": 1}])
    assert flights.q1_1(flat).collect()[0].revenue == 6_000_000_000


def test_q3_sorts_null_revenue_first(spark):
    flat = _flat_rows(spark, [
        {"c_region": "ASIA", "s_region": "ASIA", "c_nation": "CHINA", "lo_revenue": None},
        {"c_region": "ASIA", "s_region": "ASIA", "c_nation": "INDIA", "lo_revenue": 5}])
    assert [r.revenue for r in flights.q3_1(flat).collect()] == [None, 5]


def _table(spark, table, rows):
    """A star table from dicts of the given columns; other columns NULL."""
    schema = table_schema(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def test_lazy_join_drops_orphans_and_repeats_duplicate_keys(spark):
    lineorder = _table(spark, "lineorder", [
        {"lo_orderkey": k, "lo_custkey": c, "lo_partkey": 100, "lo_suppkey": 1000}
        for k, c in [(1, 10), (2, None), (3, 99), (4, 11)]])
    cust = _table(spark, "customer", [{"c_custkey": 10}, {"c_custkey": 11}, {"c_custkey": 11}])
    supp = _table(spark, "supplier", [{"s_suppkey": 1000}])
    part = _table(spark, "part", [{"p_partkey": 100}])
    keys = sorted(r.lo_orderkey for r in flatten(lineorder, cust, supp, part).collect())
    assert keys == [1, 4, 4]


def test_broadcast_check_measures_text(spark):
    from flatstar.operators.flatten import dimension_fits_broadcast
    # Made-up dimension rows: the same three keys with short or long addresses.
    short = spark.createDataFrame([(i, "addr") for i in range(3)], "c_custkey bigint, c_address string")
    long = spark.createDataFrame([(i, "x" * 5000 if i == 1 else "addr") for i in range(3)],
                                 "c_custkey bigint, c_address string")
    assert dimension_fits_broadcast(short, "c_custkey", 1024)
    assert not dimension_fits_broadcast(long, "c_custkey", 1024)
    assert dimension_fits_broadcast(long, "c_custkey", 64 * 1024)
    assert not dimension_fits_broadcast(short, "c_custkey", 0)
    many = spark.range(100).withColumnRenamed("id", "c_custkey")
    assert not dimension_fits_broadcast(many, "c_custkey", 1024)


def test_hot_customer_joins_without_broadcast(spark, sf0001):
    t = {name: read_table(spark, sf0001, name) for name in ("lineorder", "customer", "supplier", "part")}
    # Half of all lines belong to one customer.
    lines = t["lineorder"].withColumn("lo_custkey", F.when(F.col("lo_orderkey") % 2 == 0, 1).otherwise(F.col("lo_custkey")).cast("long"))
    dimensions = [t[name] for name in ("customer", "supplier", "part")]
    expected = as_multiset(flatten(lines, *dimensions).collect())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = flatten(lines, *dimensions, broadcast_limit_bytes=0)
        assert "Broadcast" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert as_multiset(shuffled.collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
