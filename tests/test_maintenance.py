"""Merging and refreshing by deliveries, published and re-partitioned flat
tables, the drill-down cube and the customer repair."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from flatstar.operators.layout import period_end, period_start, write_flat
from flatstar.operators.repair import repair_customers
from flatstar.plans import maintenance
from flatstar.schemas import DELIVERY_SCHEMA, table_schema
from flatstar.session import fresh_path
from flatstar.sources import fs
from flatstar.streaming.ingest import numbered_lines


# Made up: order lines as a delivered file holds them.
def _line(order, number, quantity):
    return f"{order},{number},1,1,1,1995-03-04,5-LOW,0,{quantity},100,100,0,100,60,0,1995-04-04,AIR,"


def _files(spark, *rows):
    return spark.createDataFrame([(name, at, dt.datetime(2024, 1, day), line) for name, at, day, line in rows], DELIVERY_SCHEMA)


def test_published_table_has_its_name_and_statistics(spark, sf0001):
    name = f"sales_{uuid.uuid4().hex[:8]}"
    stats = {r.column_name: r for r in maintenance.publish_flat_table(spark, sf0001, name).collect()}
    flat = spark.table(name)
    low, high, rows = flat.agg(F.min("lo_orderdate"), F.max("lo_orderdate"), F.count("*")).first()
    date = stats["lo_orderdate"]
    assert (date.min_value, date.max_value, date.row_count) == (str(low), str(high), rows)
    assert stats["c_name"].min_value is None
    with pytest.raises(FileExistsError):
        maintenance.publish_flat_table(spark, sf0001, name)


def test_periods_of_any_width(spark):
    day = spark.createDataFrame([(dt.date(1998, 12, 31),), (dt.date(1992, 1, 10),), (dt.date(1992, 1, 11),)], "d date")
    got = day.select(period_start("d", "10 days"), period_end(period_start("d", "10 days"), "10 days"),
                     period_start("d", "2 years"), period_end(period_start("d", "2 years"), "2 years")).collect()
    assert [tuple(map(str, r)) for r in got] == [
        ("1998-12-25", "1999-01-01", "1998-01-01", "1999-01-01"), ("1992-01-01", "1992-01-11", "1992-01-01", "1994-01-01"),
        ("1992-01-11", "1992-01-21", "1992-01-01", "1994-01-01")]
    with pytest.raises(ValueError):
        period_start("d", "0 days")


def test_repair_sets_aside_unknown_labels_and_keys_whose_rows_differ(spark):
    # Made up: hand-keyed customers.
    rows = [(1, "a", " china ", "Asia"), (1, "a", "CHINA", "ASIA"), (2, "b", "CHINA", "ASIA"), (2, "c", "CHINA", "ASIA"),
            (3, "d", "ATLANTIS", "ASIA"), (3, "d", "ATLANTIS", "ASIA"), (4, None, None, "ASIA")]
    customers = spark.createDataFrame([(k, n, "x", "y", nation, region, None, "z") for k, n, nation, region in rows],
                                      table_schema("customer"))
    repaired, set_aside = repair_customers(customers)
    assert sorted((r.c_custkey, r.c_nation) for r in repaired.select("c_custkey", F.coalesce("c_nation", F.lit("-")).alias("c_nation")).collect()) \
        == [(1, "CHINA"), (4, "-")]
    assert sorted((r.c_custkey, r.c_name) for r in set_aside.collect()) == [(2, "b"), (2, "c"), (3, "d"), (3, "d")]


def test_lines_are_numbered_across_the_pieces_of_a_file(spark):
    folder = fresh_path(spark, "lines")
    spark.range(0, 5000, numPartitions=1).selectExpr("concat('line ', id, ',\r')").write.option("lineSep", "\n").text(folder)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        got = numbered_lines(spark, folder, fresh_path(spark, "stored-lines"))
        assert got.where("line <> concat('line ', line_no - 1, ',\r')").count() == 0 and got.count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
