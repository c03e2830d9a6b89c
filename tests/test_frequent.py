"""Frequent values, and joins that split them."""

from __future__ import annotations

from pyspark.sql import functions as F

from flatstar.operators.flatten import flatten, join_dimension
from flatstar.operators.frequent import frequent_values
from flatstar.plans import maintenance
from flatstar.plans.reference_sql import reference_sql
from flatstar.sources.tables import read_star
from tests.conftest import as_multiset, duck


def test_frequent_values_equal_reference(spark, sf001):
    got = maintenance.frequent_values(spark, sf001).collect()
    assert as_multiset(got) == as_multiset(duck(sf001).execute(reference_sql()["frequent_values"]).fetchall())


def test_no_frequent_value_is_missed_among_many_rare_ones(spark):
    # 99 values at exactly one in a hundred, spread over partitions, the rest all different or NULL.
    rows = spark.range(20_000).select(F.when(F.col("id") < 19_800, F.col("id") % 99).when(F.col("id") % 2 == 0, F.col("id")).alias("v"),
                                      F.lit(None).cast("string").alias("nothing"), F.lit("it's \\").alias("one")).repartition(7)
    got = {(r.column_name, r.value): r.value_rows for r in frequent_values(rows, "t").collect()}
    assert got == {("v", str(i)): 200 for i in range(99)} | {("one", "it's \\"): 20_000}
    assert frequent_values(rows.limit(0), "t").collect() == []


def test_a_hot_customer_is_split_over_tasks(spark, sf0001):
    t = read_star(spark, sf0001)
    lines = t["lineorder"].withColumn("lo_custkey", F.when(F.col("lo_linenumber") <= 2, 1).otherwise(F.col("lo_custkey")).cast("long"))
    hot = {"lo_custkey": [int(r.value) for r in frequent_values(lines.select("lo_custkey"), "lineorder").collect()]}
    expected = flatten(lines, t["customer"], t["supplier"], t["part"])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        split = flatten(lines, t["customer"], t["supplier"], t["part"], 0, hot)
        assert as_multiset(split.collect()) == as_multiset(expected.collect())
        joined = join_dimension(lines, t["customer"], "lo_custkey", "c_custkey", 0, hot["lo_custkey"])
        tasks = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
        assert len(tasks) == 8 and tasks[-1] <= 2 * tasks[4]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
