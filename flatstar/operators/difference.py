"""What differs between two versions of a table.

Rows fall into ranges by the hash of their key. Each version adds up the hashes of
its rows per range, and only the rows of ranges whose sums differ are compared.
Versions that are nearly equal thus cost little more than reading them. Where most
ranges differ, whole rows change tasks once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# There are two to this power ranges.
RANGE_BITS = 16


def _range(keys: list[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - RANGE_BITS)


def _differing(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """The ranges in which the versions' rows differ, 2 ** RANGE_BITS at most."""
    # A hash passes over NULL, so that a value and a NULL could change places unseen: it also gets where NULLs are.
    values = [value for c in before.columns for value in (F.isnull(c), F.col(c))]

    def sums(df: DataFrame, sign: int) -> DataFrame:
        # Two hashes with other seeds make equal sums of unequal rows as good as impossible; a count tells repeats.
        # Half a hash at a time, sums of two billion rows fit into a long.
        hashed = df.select(_range(keys).alias("_range"), *(F.xxhash64(F.lit(seed), *values).alias(f"_h{seed}") for seed in (1, 2)))
        halves = {f"{h}_{part}": half for h in ("_h1", "_h2") for part, half in
                  (("low", F.col(h).bitwiseAND(0xFFFFFFFF)), ("high", F.shiftrightunsigned(h, 32)))}
        return hashed.groupBy("_range").agg(*((F.sum(half) * sign).alias(name) for name, half in halves.items()),
                                            (F.count("*") * sign).alias("_rows"))

    both = sums(before, -1).unionByName(sums(after, 1))
    totals = [c for c in both.columns if c != "_range"]
    return both.groupBy("_range").agg(*(F.sum(c).alias(c) for c in totals)).where(" OR ".join(f"{c} <> 0" for c in totals)).select("_range")


def table_difference(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct row that one version holds more often than the other: change
    ('added' or 'removed'), copies (how many more), restated (both versions have a
    row with its ``keys``) and the row. Rows are equal if all columns are, NULL to NULL."""
    columns = before.columns
    after = after.select(*columns)
    # A list of at most 65,536 numbers, small enough for every task.
    ranges = F.broadcast(_differing(before, after, keys))
    sides = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    # Dealt by key, equal rows and rows of equal keys are in one task, so neither step below moves them again.
    dealt = sides.withColumn("_range", _range(keys)).join(ranges, "_range", "left_semi").drop("_range").repartition(*keys)
    rows = dealt.groupBy(*columns).agg(F.sum("_n").alias("_more"), F.min("_n").alias("_first"), F.max("_n").alias("_last"))
    same_key = Window.partitionBy(*keys)
    return rows.withColumn("restated", F.min("_first").over(same_key) < F.max("_last").over(same_key)).where("_more <> 0").select(
        F.when(F.col("_more") > 0, "added").otherwise("removed").alias("change"), F.abs("_more").alias("copies"), "restated", *columns)
