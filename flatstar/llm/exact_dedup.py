"""Exact duplicates through an extendible-hash index kept on shared files.

Texts are equal when they are the same without white space. The index holds one
entry per distinct text, in buckets that each cover a range of 64-bit hash keys.
Its directory starts with one bucket and doubles: a bucket with more entries
than its capacity is split by the next bit of the key. One task owns a bucket
and writes it. Copies are grouped by key and SHA-256 digest before entries are
placed, so texts whose keys collide have entries of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.storage import store

BUCKET_ENTRIES = 500_000
# The directory has at most 2^DIRECTORY_BITS slots, so it is always small.
DIRECTORY_BITS = 12


def without_white_space(text: Column) -> Column:
    """The text without its ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS)


def split_buckets(slot_entries: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """The directory's buckets as (first slot, number of slots), in key order.
    Each bucket holds at most ``capacity`` entries or is a single slot."""
    buckets, waiting = [], [(0, 1 << DIRECTORY_BITS)]
    while waiting:
        first, width = waiting.pop()
        if width > 1 and sum(slot_entries.get(s, 0) for s in range(first, first + width)) > capacity:
            waiting += [(first + width // 2, width // 2), (first, width // 2)]
        else:
            buckets.append((first, width))
    return buckets


def build_index(spark: SparkSession, rows: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The index over ``rows`` of doc_id, n_chars, key and digest.

    An entry has bucket, key, digest, keep_id (the row with the most characters,
    then the smallest doc_id) and group_size. Copies are counted before any
    exchange, so a text with very many copies is one entry per task.
    """
    entries = store(spark, rows.groupBy("key", "digest").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id")).doc_id.alias("keep_id"),
        F.count("*").alias("group_size")), "entries")
    filled = {r.slot: r.n for r in entries.groupBy(_slot(F.col("key")).alias("slot")).agg(F.count("*").alias("n")).collect()}
    slots = [(slot, number) for number, (first, width) in enumerate(split_buckets(filled, capacity))
             for slot in range(first, first + width)]
    directory = spark.createDataFrame(slots, "slot long, bucket int")
    placed = entries.withColumn("slot", _slot(F.col("key"))).join(F.broadcast(directory), "slot").drop("slot")
    owners = placed.repartition("bucket").sortWithinPartitions("bucket", "key", "digest")
    return store(spark, owners, "index")


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal without white space.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one row
    per input row: doc_id, keep_id (the row of its group that stays), group_size,
    kept and text_sha256. Null and blank texts are all equal. Rows that repeat a
    doc_id each count, and all of them stay if that doc_id stays. An empty table
    gives an empty result.
    """
    plain = without_white_space(F.col("text"))
    rows = store(spark, docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                                    F.sha2(plain.cast("binary"), 256).alias("digest"))
                 .withColumn("key", F.xxhash64("digest")), "rows")
    index = build_index(spark, rows)
    return (rows.join(index, ["key", "digest"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))
