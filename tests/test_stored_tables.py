"""Safety of stored tables: replacing one, its statistics, and late files."""

from __future__ import annotations

import os
import time

import pytest

from flatstar.operators import layout
from flatstar.operators.flatten import flatten
from flatstar.operators.stats import distinct_estimates, register_and_analyze
from flatstar.session import fresh_path
from flatstar.sources import fs
from flatstar.sources.tables import read_star
from flatstar.streaming.ingest import landed_lines


@pytest.fixture(scope="module")
def flat(spark, sf0001):
    star = read_star(spark, sf0001)
    return flatten(star["lineorder"], star["customer"], star["supplier"], star["part"])


def test_a_failed_replacement_keeps_the_old_rows(spark, flat, monkeypatch):
    target = layout.write_flat(flat, fresh_path(spark, "replaced"))
    before = layout.read_stored(spark, target).count()
    move = fs.rename

    def break_off(session, source, destination):
        if ".staging-" in source:
            raise RuntimeError("made up: the disk went away")
        move(session, source, destination)

    monkeypatch.setattr(fs, "rename", break_off)
    with pytest.raises(RuntimeError, match="disk went away"):
        layout.write_flat(flat.limit(5), target, mode="overwrite")
    assert layout.read_stored(spark, target).count() == before
    monkeypatch.setattr(fs, "rename", move)
    layout.write_flat(flat.limit(5), target, mode="overwrite")
    assert layout.read_stored(spark, target).count() == 5


def test_partitioned_tables_have_row_counts(spark, flat):
    target = layout.write_flat(flat, fresh_path(spark, "counted"))
    register_and_analyze(spark, "counted_flat", target)
    facts = {r.col_name: r.data_type for r in spark.sql("DESCRIBE EXTENDED counted_flat").collect()}
    assert f"{layout.read_stored(spark, target).count()} rows" in facts["Statistics"]
    assert spark.table("counted_flat").count() == layout.read_stored(spark, target).count()


def test_empty_text_is_a_distinct_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "word string")
    assert round(distinct_estimates(df, "t").first().distinct_estimate) == 3


def test_files_with_old_times_are_loaded_after_a_restart(spark, tmp_path):
    landing, out, marks = (str(tmp_path / d) for d in ("landing", "out", "marks"))
    os.makedirs(landing)

    def load():
        query = (landed_lines(spark, landing).select("line").writeStream.format("parquet").option("checkpointLocation", marks)
                 .trigger(availableNow=True).start(out))
        query.awaitTermination()
        return sorted(r.line for r in spark.read.parquet(out).collect())

    (tmp_path / "landing" / "new.csv").write_text("new\n")
    assert load() == ["new"]
    late = tmp_path / "landing" / "late.csv"
    late.write_text("late\n")
    month_ago = time.time() - 30 * 86400
    os.utime(late, (month_ago, month_ago))
    assert load() == ["late", "new"]
    assert load() == ["late", "new"]
