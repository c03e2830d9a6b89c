"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm import (decontaminate, exact_dedup, language, ngram_join, packing, search, secret_scan, sharding,
                          toxicity)
from flatstar.llm.storage import read_documents, store

PACKING_TOKENIZER = "word_bpe_49k.json"
# The token that ends a packed document.
END_ID = 2
TOXIC_SCORE = 0.7
SHARDS = 40


def tokenizer_path(name: str) -> str:
    """A file of the folder that the environment names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_class(classes: int) -> Column:
    """A document's class for splits into training and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % classes


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A third of the labels is held out."""
    docs, held_out = read_documents(spark, folder), _id_class(3) == 1
    model = toxicity.train(docs, read_documents(spark, folder, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document, counted and listed."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = secret_scan.find_secrets(spark, docs, secret_scan.train(secret_scan.labelled_samples(docs)))
    base = secret_scan.KINDS[:3]
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in base),
                        F.sha2(secret_scan.span_list(base).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.span_list(secret_scan.KINDS).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.near_duplicate_groups(spark, read_documents(spark, folder), words=3, percent=90)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = packing.pack_documents(read_documents(spark, folder), tokenizer_path(PACKING_TOKENIZER), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. A quarter of the documents is held out."""
    docs, held_out = read_documents(spark, folder), _id_class(4) == 2
    trees = language.train(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), trees).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for white space."""
    return exact_dedup.exact_duplicates(spark, read_documents(spark, folder))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = store(spark, read_documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "rows")
    return (sharding.uniform_shards(spark, rows, SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of passages of benchmark items, and of which."""
    found = decontaminate.find_passages(spark, read_documents(spark, folder).select("doc_id", "text"),
                                        read_documents(spark, folder, "benchmark"))
    ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", decontaminate.words_in_spans().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search.best_documents(spark, read_documents(spark, folder), read_documents(spark, folder, "benchmark"))
