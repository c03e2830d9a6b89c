"""Table and column statistics, as a loader gathers them after each load.

Each table is summarised by a single distributed aggregate (one scan, partial
aggregation on every task), then unpivoted to one row per column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sketch size: 2^12 registers give a relative standard error of about 1.6%,
# so the estimate is within 10% of the exact count with a wide margin (six
# errors). Each column's sketch is one compact binary buffer, merged across
# tasks, so the aggregate stays small whatever the column count.
SKETCH_LG_K = 12


def column_stats(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs and the smallest and largest non-NULL value
    compared in the column's own type, written as text (integers in base 10,
    dates as yyyy-MM-dd, text unchanged)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.col(c)).alias(f"_n{i}"),
                 F.min(F.col(c)).cast("string").alias(f"_lo{i}"),
                 F.max(F.col(c)).cast("string").alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null"),
                 F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
        for i, c in enumerate(df.columns)]))
    return (wide.select(F.col("_rows"), rows.alias("s"))
            .select(F.lit(table_name).alias("table_name"), "s.column_name",
                    F.col("_rows").cast("long").alias("row_count"),
                    (F.col("_rows") - F.col("s.non_null")).cast("long").alias("null_count"),
                    "s.min_value", "s.max_value"))


def _sketch_key(col: str, dtype: T.DataType) -> Column:
    """The value a column feeds its sketch: text as its bytes (values are
    distinct when their bytes differ), dates as day numbers, small integers
    widened; the sketch accepts integers, longs and bytes."""
    if isinstance(dtype, T.StringType):
        # The sketch skips empty values, so each text gets a leading character.
        return F.concat(F.lit("="), F.col(col)).cast("binary")
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(col))
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return F.col(col).cast("int")
    if isinstance(dtype, (T.IntegerType, T.LongType, T.BinaryType)):
        return F.col(col)
    return F.col(col).cast("string").cast("binary")


def distinct_estimates(df: DataFrame, table_name: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per column: estimated distinct non-NULL values (HyperLogLog sketches
    built on every task and merged; NULLs are skipped, an empty column
    estimates 0)."""
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(f.name, f.dataType), lg_k))
                    .alias(f"_d{i}") for i, f in enumerate(df.schema.fields)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("double").alias("d"))
        for i, c in enumerate(df.columns)]))
    return wide.select(rows.alias("s")).select(
        F.lit(table_name).alias("table_name"), "s.column_name",
        F.col("s.d").alias("distinct_estimate"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def analyze(spark: SparkSession, table: str, columns: bool = True) -> None:
    """Store table (and column) statistics in the catalog for the planner."""
    suffix = " FOR ALL COLUMNS" if columns else ""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS{suffix}")


def catalog_stats(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The statistics that the catalog keeps for ``columns`` of a table: rows,
    NULLs, and the smallest and largest value where it has them (numbers and
    dates, as text). Only the catalog is asked, no data is read."""
    def described(column: str = "") -> dict[str, str]:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table} {column}").collect()
        return {r[0]: None if r[1] == "NULL" else r[1] for r in rows}

    row_count = int(re.search(r"(\d+) rows", described()["Statistics"])[1])
    found = [(c, described(f"`{c}`")) for c in columns]
    return spark.createDataFrame([(c, row_count, int(d["num_nulls"]), d["min"], d["max"]) for c, d in found],
                                 "column_name string, row_count long, null_count long, min_value string, max_value string")


def register_and_analyze(spark: SparkSession, table: str, path: str,
                         columns: bool = True) -> str:
    """Register Parquet data at ``path`` as catalog table ``table`` and
    gather its statistics, so later joins are planned from real sizes."""
    spark.catalog.createTable(table, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.catalog.recoverPartitions(table)
    analyze(spark, table, columns)
    return table
