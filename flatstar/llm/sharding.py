"""A uniform shuffle of rows into shards of exact sizes.

How many rows go from each partition to each shard is drawn beforehand from the
multivariate hypergeometric distribution, which is what a uniform permutation of
all rows would give. Each partition is then permuted by itself and dealt out by
these counts, and each shard is permuted once more after the exchange.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatstar.llm.storage import store

PARTITION_ROWS = 100_000
MAX_PARTITIONS = 4096
# A shard is permuted in so many pieces, so no task holds a shard.
_PIECE_BITS = 8


def _draw(rng: np.random.Generator, wanted: int, others: int, drawn: int) -> int:
    """How many of ``drawn`` rows are among the ``wanted`` ones.

    Probabilities of neighbouring counts have a simple ratio, so they follow from the
    likeliest count's. Those left out are too small for a random number to meet.
    """
    least, most, total = max(0, drawn - others), min(drawn, wanted), wanted + others
    if least == most:
        return least
    likeliest = (drawn + 1) * (wanted + 1) // (total + 2)
    spread = (drawn * (wanted / total) * (others / total) * ((total - drawn) / (total - 1))) ** 0.5
    reach = int(12 * spread) + 40
    first = max(least, likeliest - reach)
    k = np.arange(first, min(most, likeliest + reach), dtype=np.float64)
    ratios = np.log((wanted - k) / (k + 1)) + np.log((drawn - k) / (others - drawn + k + 1))
    logs = np.concatenate(([0.0], np.cumsum(ratios)))
    upto = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(upto, rng.random() * upto[-1], side="right"))


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows from each partition (row) to each shard (column). Columns add up to
    shard sizes at most one apart."""
    rng = np.random.default_rng(seed)
    total = sum(partition_rows)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in partition_rows:
        left, others, counts = rows, sum(free), []
        for s in range(shards):
            others -= free[s]
            counts.append(_draw(rng, free[s], others, left))
            left -= counts[-1]
        free = [f - c for f, c in zip(free, counts)]
        matrix.append(counts)
    return matrix


def uniform_shards(spark: SparkSession, rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's place in its shard, gapless from 0.

    ``rows`` may have any columns that can be hashed; columns named shard or slot
    are replaced. The result depends on the rows and the seed alone, not on how
    they are stored, so a task that runs again deals the same. Equal rows are
    interchangeable and each get a place. An empty table gives an empty result.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    n = rows.count()
    partitions = int(min(MAX_PARTITIONS, max(1, -(-n // PARTITION_ROWS))))
    held = rows.select(*columns, F.xxhash64(F.lit(seed), *columns).alias("_draw"))
    held = held.withColumn("_from", F.pmod("_draw", F.lit(partitions)))
    counts = {r["_from"]: r["n"] for r in held.groupBy("_from").agg(F.count("*").alias("n")).collect()}
    matrix = communication_matrix([counts.get(p, 0) for p in range(partitions)], shards, seed)
    ends = spark.createDataFrame([(p, np.cumsum(row).tolist()) for p, row in enumerate(matrix)], "_from long, _ends array<long>")

    local = Window.partitionBy("_from").orderBy(F.xxhash64(F.lit(seed + 1), "_draw"), *columns)
    dealt = (held.withColumn("_place", F.row_number().over(local)).join(F.broadcast(ends), "_from")
             .withColumn("shard", F.size(F.filter("_ends", lambda e: e < F.col("_place"))))
             .withColumn("_again", F.xxhash64(F.lit(seed + 2), "_draw"))
             .withColumn("_piece", F.shiftrightunsigned("_again", 64 - _PIECE_BITS)))
    dealt = store(spark, dealt.select(*columns, "shard", "_again", "_piece"), "dealt")

    pieces = dealt.groupBy("shard", "_piece").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("shard").orderBy("_piece")) - F.col("_rows")
    pieces = pieces.select("shard", "_piece", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy("_again", *columns))
    return (dealt.withColumn("_place", place).join(pieces, ["shard", "_piece"])
            .select(*columns, "shard", (F.col("_before") + F.col("_place") - 1).alias("slot")))
