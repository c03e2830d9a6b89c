"""What a job sends, keeps and starts must follow from the size of its tables."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from flatstar.llm.storage import store
from flatstar.operators import flatten as flatten_module
from flatstar.operators.flatten import flatten, flatten_arranged
from flatstar.operators.layout import scan_flat, write_flat
from flatstar.plans import maintenance
from flatstar.schemas import CLUSTER_KEYS
from flatstar.session import fresh_path
from flatstar.sources import csv_text, fs
from flatstar.sources.tables import read_star
from flatstar.streaming import ingest, sales_summary
from tests.conftest import as_multiset


def test_a_stored_table_leaves_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {name for name in blocks.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}

    before = shuffles()
    store(spark, spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert shuffles() <= before


def test_flat_rows_change_tasks_without_the_dimensions_text(spark, sf0001):
    star, seen = read_star(spark, sf0001), []
    # A customer that is there twice, with another region, and one that is there twice unchanged.
    twice = star["customer"].where("c_custkey = 1").withColumn("c_region", F.lit("ASIA"))
    star["customer"] = star["customer"].unionByName(twice).unionByName(star["customer"].where("c_custkey = 2"))
    expected = as_multiset(flatten(star["lineorder"], star["customer"], star["supplier"], star["part"]).collect())

    flatten_arranged(star, CLUSTER_KEYS, lambda rows: seen.append(rows.columns) or rows)
    assert not {"c_name", "c_address", "s_address", "p_name"} & set(seen[0])
    assert as_multiset(scan_flat(spark, write_flat(star, fresh_path(spark, "flat"))).collect()) == expected


def test_text_of_a_large_dimension_is_joined_to_arranged_rows(spark, sf0001, monkeypatch):
    # As if each dimension took 160 MB, which a million parts do.
    monkeypatch.setattr(flatten_module, "dimension_fits_broadcast",
                        lambda dim, key, limit=flatten_module.BROADCAST_LIMIT_BYTES: 160 * 1024 * 1024 <= limit)
    seen = []
    flatten_arranged(read_star(spark, sf0001), CLUSTER_KEYS, lambda rows: seen.append(rows.columns) or rows)
    assert not {"c_name", "c_address", "s_address", "p_name"} & set(seen[0])


def test_many_small_files_are_one_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(20):
        (landing / f"orders.{i}").write_text("not an order line\n")
    target, quarantine, marks = (str(tmp_path / name) for name in ("loaded", "quarantine", "marks"))
    ingest.ingest(spark, str(landing), target, quarantine, marks).awaitTermination()
    assert fs.list_folders(spark, quarantine) == ["batch_id=0"]
    assert spark.read.parquet(quarantine).count() == 20


def test_exported_files_are_cut(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_text, "LINES_PER_FILE", 10)
    path = csv_text.write_lines(spark.range(25).coalesce(1).select(F.col("id").cast("string")), str(tmp_path / "lines"))
    assert len(fs.list_files(spark, path, ".txt")) == 3
    assert spark.read.text(path).count() == 25


def test_one_call_keeps_the_newest_of_many_order_lines():
    def frame(*rows):
        return pd.DataFrame(rows, columns=["lo_orderkey", "lo_linenumber", "arrived_at", "file_name", "byte_offset", "fact"])

    state = SimpleNamespace(exists=False, get=None)

    def update(value):
        state.exists, state.get = True, value

    state.update = update

    def changes(*rows):
        return sorted(row for part in sales_summary._newest((0,), iter([frame(*rows)]), state) for row in part.itertuples(index=False, name=None))

    assert changes((1, 1, 5, "a", 0, "old"), (1, 1, 6, "a", 9, "new"), (2, 1, 5, "a", 3, "other")) == [(1, "new"), (1, "other")]
    assert changes((1, 1, 7, "b", 0, "newest"), (2, 1, 4, "b", 9, "late")) == [(-1, "new"), (1, "newest")]
    assert changes((2, 1, 5, "a", 3, "other")) == []


def test_the_line_parser_stays_small_enough_to_be_compiled(spark):
    lines = spark.range(10).select(F.col("id").cast("string").alias("line"))
    plan = spark.sparkContext._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(
        csv_text.parse_lines(lines)._jdf.queryExecution(), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan)]
    # The JVM interprets methods of more than 8,000 bytes, line after line.
    assert sizes and max(sizes) < 8000


def test_layouts_compared_by_blocks_are_both_made_from_the_star_tables(spark, sf0001, monkeypatch):
    made = []
    monkeypatch.setattr(maintenance, "write_flat", lambda flat, *args, **kwargs: made.append(type(flat)) or write_flat(flat, *args, **kwargs))
    assert maintenance.flat_block_skipping(spark, sf0001).count() == 26
    assert made == [dict, dict]


def test_star_tables_are_clustered_by_an_expression(spark, sf0001):
    star, key = read_star(spark, sf0001), F.length("c_nation") * 100 + F.length("s_nation")
    target = write_flat(star, fresh_path(spark, "flat"), keys=[key], partitions=1)
    stored = scan_flat(spark, target)
    assert as_multiset(stored.collect()) == as_multiset(flatten(*(star[t] for t in ("lineorder", "customer", "supplier", "part"))).collect())
    for path in fs.list_files(spark, target):
        places = [r[0] for r in spark.read.parquet(path).select(key).collect()]
        assert places == sorted(places)
