"""Values of the next row in the order of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_next(spark: SparkSession, docs: DataFrame, columns: list[str], pieces: int) -> DataFrame:
    """Add next_<column>: the values of the row with the next doc_id, after the last the first.

    The ids are cut into ranges, and each range also gets the first row of the
    range after it, so no task holds all rows.
    """
    parts = [i / pieces for i in range(1, pieces)]
    cuts = sorted(set(docs.approxQuantile("doc_id", parts, 0.1 / pieces))) if parts else []
    bounds = F.array(*map(F.lit, [int(c) for c in cuts])).cast("array<long>")
    piece = F.size(F.filter(bounds, lambda b: b < F.col("doc_id")))
    firsts = [(r.piece, r.first) for r in docs.groupBy(piece.alias("piece")).agg(F.min("doc_id").alias("first")).orderBy("piece").collect()]
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    rows = docs.withColumn("_piece", piece).withColumn("_guest", F.lit(0))
    if before:
        guest = F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)), F.col("doc_id"))
        rows = rows.union(docs.filter(F.col("doc_id").isin(list(before))).withColumn("_piece", guest).withColumn("_guest", F.lit(1)))
    order = Window.partitionBy("_piece").orderBy("_guest", "doc_id")
    return (rows.withColumn("_next", F.lead(F.struct(*columns)).over(order)).filter("_guest = 0")
            .select(*docs.columns, *(F.col(f"_next.{c}").alias(f"next_{c}") for c in columns)))
