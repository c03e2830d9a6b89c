"""Stored flat table: partitions, clustering, pruning, refusal, rebuild,
bucketing and compaction."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flatstar.operators.layout import compact, read_stored, scan_flat, write_bucketed, write_flat
from flatstar.plans import jobs
from flatstar.plans.reference_sql import reference_sql
from flatstar.schemas import CLUSTER_KEYS
from flatstar.session import fresh_path, local_path
from flatstar.sources import fs
from flatstar.sources.tables import read_table
from tests.conftest import as_multiset, duck


@pytest.fixture(scope="module")
def stored(spark, sf001):
    target = fresh_path(spark, "flat-test")
    jobs.build_flat(spark, sf001, target)
    return target


def _files(path):
    out = []
    for root, _, names in os.walk(local_path(path)):
        out += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    return out


def test_stored_rows_equal_reference(spark, sf001, stored):
    got = scan_flat(spark, stored).collect()
    expected = duck(sf001).execute(reference_sql()["build_flat_table"]).fetchall()
    assert len(got) == len(expected)
    assert as_multiset(got) == as_multiset(expected)


def test_yearly_partitions_and_sorted_files(spark, stored):
    years = sorted({os.path.basename(os.path.dirname(f)) for f in _files(stored)})
    assert years == [f"period_start={y}-01-01" for y in range(1992, 1999)]
    for path in _files(stored):
        rows = pq.read_table(path, columns=CLUSTER_KEYS).to_pylist()
        keys = [tuple((v is None, v if v is not None else "") if not isinstance(v, dt.date)
                      else (False, v) for v in (r[k] for k in CLUSTER_KEYS)) for r in rows]
        assert keys == sorted(keys), path
        assert len({r["lo_orderdate"].year for r in rows}) == 1


def test_existing_target_is_refused(spark, sf001, stored):
    with pytest.raises(FileExistsError):
        write_flat(jobs.flat_rows(spark, sf001), stored)


def test_bad_label_fails_and_writes_nothing(spark, sf001):
    flat = jobs.flat_rows(spark, sf001).withColumn(
        "c_region", F.when(F.col("lo_orderkey") == 1, F.lit("asia")).otherwise(F.col("c_region")))
    target = fresh_path(spark, "flat-bad")
    with pytest.raises(Exception):
        write_flat(flat, target)
    assert not fs.exists(spark, target)


def test_out_of_range_date_fails(spark, sf001):
    flat = jobs.flat_rows(spark, sf001).withColumn("lo_orderdate", F.lit(dt.date(1999, 1, 1)))
    with pytest.raises(Exception):
        write_flat(flat, fresh_path(spark, "flat-late"))


def test_rebuild_replaces_all_rows_and_failure_keeps_old(spark, sf001):
    target = fresh_path(spark, "flat-rebuild")
    flat = jobs.flat_rows(spark, sf001)
    write_flat(flat.where(F.col("lo_quantity") < 10), target)
    bad = flat.withColumn("p_mfgr", F.lit("MFGR#9"))
    with pytest.raises(Exception):
        write_flat(bad, target, mode="overwrite")
    assert scan_flat(spark, target).count() == flat.where(F.col("lo_quantity") < 10).count()
    write_flat(flat, target, mode="overwrite")
    assert scan_flat(spark, target).count() == flat.count()


def test_bucketing_keeps_orders_together(spark, sf001):
    rows = jobs.hash_distribute_lineorder(spark, sf001, buckets=16)
    per_order = rows.groupBy("lo_orderkey").agg(F.countDistinct("bucket").alias("b"))
    assert per_order.where("b > 1").count() == 0
    assert rows.count() == read_table(spark, sf001, "lineorder").count()
    # The stored bucket is Spark's bucket hash of the key, the same on every
    # run and for every table bucketed the same way.
    expected = F.pmod(F.hash("lo_orderkey"), F.lit(16))
    assert rows.where(~F.col("bucket").between(0, 15) | (F.col("bucket") != expected)).count() == 0


def test_bucketing_null_and_repeated_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (7, 3), (7, 3), (8, 4)], "k bigint, v int")
    table = f"bucketed_{fresh_path(spark, 'x').rsplit('-', 1)[1]}"
    write_bucketed(df, table, fresh_path(spark, "bucketed"), "k", 4)
    from flatstar.operators.layout import bucket_of_file
    got = spark.table(table).select("k", "v", bucket_of_file().alias("bucket")).collect()
    assert sorted((r.v for r in got)) == [1, 2, 3, 3, 4]
    assert len({r.bucket for r in got if r.k is None}) == 1
    assert len({r.bucket for r in got if r.k == 7}) == 1
    spec = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    assert spec.get("Num Buckets") == "4" and "k" in spec.get("Bucket Columns", "")


def test_compaction_caps_files_and_sorts(spark, sf001):
    source = fresh_path(spark, "small-files")
    read_table(spark, sf001, "lineorder").repartition(24).write.parquet(source)
    target = fresh_path(spark, "compacted")
    compact(spark.read.parquet(source), target, "lo_orderdate", ["lo_orderkey", "lo_linenumber"], 2)
    assert spark.read.parquet(source).count() == read_table(spark, sf001, "lineorder").count()
    per_year = {}
    for path in _files(target):
        per_year.setdefault(os.path.dirname(path), []).append(path)
        rows = pq.read_table(path, columns=["lo_orderdate", "lo_orderkey", "lo_linenumber"]).to_pylist()
        keys = [(r["lo_orderdate"], r["lo_orderkey"], r["lo_linenumber"]) for r in rows]
        assert keys == sorted(keys)
    assert max(len(v) for v in per_year.values()) <= 2
    got = spark.read.parquet(target).drop("order_year")
    assert as_multiset(got.collect()) == as_multiset(spark.read.parquet(source).collect())


def test_bucketed_write_records_spec(spark, sf001):
    name = "bucket_spec_check"
    write_bucketed(read_table(spark, sf001, "part"), name, fresh_path(spark, "parts-b"),
                   "p_partkey", 4)
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert described.get("Num Buckets") == "4"


def test_bucketing_with_several_files_per_bucket(spark, sf001):
    from flatstar.operators.layout import bucket_of_file
    from flatstar.sources import fs
    lines = read_table(spark, sf001, "lineorder")
    table = f"bucketed_{fresh_path(spark, 'x').rsplit('-', 1)[1]}"
    path = fresh_path(spark, "bucketed")
    write_bucketed(lines, table, path, "lo_orderkey", 4, files_each=3)
    rows = spark.table(table).select("lo_orderkey", bucket_of_file().alias("bucket"))
    assert rows.count() == lines.count()
    assert rows.where(F.col("bucket") != F.pmod(F.hash("lo_orderkey"), F.lit(4))).count() == 0
    assert len(fs.list_files(spark, path)) <= 12
