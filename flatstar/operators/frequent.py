"""Values that many rows share, and joins that split them over tasks.

Tasks keep a bounded summary of each column from which no frequent value can be
missing; the summaries are merged, and only what they hold is counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatstar.functions import one_of

# A value is frequent if at least one row in so many has it.
ONE_IN = 100


def frequent_values(df: DataFrame, table_name: str, one_in: int = ONE_IN) -> DataFrame:
    """Every frequent non-NULL value of every column of ``df``: table_name,
    column_name, value as text, value_rows and row_count. Rows with a NULL count in
    row_count; text is compared by its bytes."""
    texts = df.select(*(F.col(c).cast("string").alias(c) for c in df.columns))
    # At most 2 * one_in values per column; twice what can be frequent leaves room for merging.
    held = texts.stat.freqItems(df.columns, 1 / (2 * one_in)).first()
    likely = {c: [v for v in held[f"{c}_freqItems"] or [] if v is not None] for c in df.columns}
    found = F.array_compact(F.array(*(F.when(F.expr(one_of(c, values)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                                      for c, values in likely.items() if values))).cast("array<struct<column_name:string,value:string>>")
    rows = df.count()
    return (texts.select(F.explode(found).alias("found")).groupBy("found.column_name", "found.value").agg(F.count("*").alias("value_rows"))
            .where(F.col("value_rows") * one_in >= rows)
            .select(F.lit(table_name).alias("table_name"), "column_name", "value", "value_rows", F.lit(rows).cast("long").alias("row_count")))


def join_split(fact: DataFrame, dim: DataFrame, fk: str, pk: str, frequent: list[int], parts: int) -> DataFrame:
    """Inner equi-join on ``fk = pk`` by shuffling, without ``pk``, in which the fact
    rows of each ``frequent`` key are dealt over ``parts`` parts and its dimension
    rows go to all of these. Other keys stay whole. Several times more parts than
    tasks spread more evenly, as parts fall to tasks by hash."""
    if not frequent:
        return fact.join(dim, fact[fk] == dim[pk], "inner").drop(pk)
    # What a row holds decides its part, so a task that runs again deals it the same way.
    part = F.when(F.expr(one_of(fk, frequent)), F.pmod(F.xxhash64(*fact.columns), F.lit(parts)).cast("int")).otherwise(0)
    copies = F.when(F.expr(one_of(pk, frequent)), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    dealt, copied = fact.withColumn("_part", part), dim.withColumn("_copy", F.explode(copies))
    return dealt.join(copied, (F.col(fk) == F.col(pk)) & (F.col("_part") == F.col("_copy")), "inner").drop(pk, "_part", "_copy")
