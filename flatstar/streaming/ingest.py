"""Continuous loading of CSV order-line files as they land in a folder.

The landing folder is read with the streaming text source: each micro-batch
takes new files in order of arrival (modification time), as many as ``BATCH_BYTES``
allow. A batch has costs of its own, such as reading the dimensions, so their number
follows from the bytes that land, not from the number of files. The source's checkpoint records which files each batch
took, so a file name is loaded once and never again, a re-delivery under a
new name is loaded as a new file, and a restart resumes after the last
committed batch.

Exactly-once output. Every batch writes its good rows and its malformed
lines into partitions named by the batch id, replacing whatever an earlier,
interrupted attempt of the same batch left there; a replayed batch holds the
same files, so nothing is lost or doubled.

Line numbers. A file may be split across tasks. Within a batch each line gets
its split's start offset and a task-local position; per (file, split) the
lines are counted, the counts summed over earlier splits of the same file
(a tiny table: one row per split), and the line number is that prefix plus
the position within the split. No file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatstar.functions import checked_labels, checked_order_date
from flatstar.operators.feed import ORIGIN
from flatstar.operators.flatten import flatten
from flatstar.operators.layout import period_start
from flatstar.schemas import FLAT_COLUMNS, PERIOD_COLUMN, table_columns, table_schema
from flatstar.sources.csv_text import parse_lines
from flatstar.sources.tables import write_new

BATCH_COLUMN = "batch_id"
# Copies and moves keep a file's modification time, so a file that lands today
# may look years old; it is loaded all the same.
MAX_FILE_AGE = "36500d"
# Bytes of files that a batch takes, unless the caller limits their number.
BATCH_BYTES = 512 * 1024 * 1024


def batch_limit(max_files_per_trigger: int | None) -> dict[str, int]:
    """Reader options for how many files a batch takes; a larger file is a batch of its own."""
    return {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {"maxBytesPerTrigger": BATCH_BYTES}


def landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw lines of the files landing in ``landing``, with the
    file name, split offset and arrival time of each."""
    return (spark.readStream.format("text")
            .option("lineSep", "\n")
            .options(**batch_limit(max_files_per_trigger))
            .option("maxFileAge", MAX_FILE_AGE)
            .load(landing)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_split"),
                    F.col("_metadata.file_modification_time").alias("arrived_at"),
                    F.col("value").alias("line")))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add the 1-based ``line_no`` of each line within its file.

    ``lines`` has file_name, ``_split`` (where in its file a line's piece starts)
    and ``_pos``, which grows along each piece; it must be persisted or stored by
    the caller so that the positions are computed once.
    """
    splits = (lines.groupBy("file_name", "_split")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")))
    earlier = Window.partitionBy("file_name").orderBy("_split") \
        .rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (lines.join(splits, ["file_name", "_split"])
            .withColumn("line_no", F.col("_before") + F.col("_pos") - F.col("_first") + 1)
            .drop("_n", "_first", "_before", "_pos", "_split"))


def numbered_lines(spark: SparkSession, landing: str, stored: str) -> DataFrame:
    """Every line of the text files in ``landing`` as file_name, line_no and line,
    unchanged but for its line feed. Large files are read in several pieces. The
    lines are stored at ``stored`` with their places before they are numbered."""
    lines = (spark.read.format("text").option("lineSep", "\n").load(landing)
             .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
                     F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line")))
    return number_lines(write_new(lines, stored)).select("file_name", "line_no", "line")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").option("compression", "zstd") \
        .parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def ingest(spark: SparkSession, landing: str, target: str, quarantine: str,
           checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True,
           processing_time: str | None = None):
    """Start loading ``landing`` into ``target`` (good rows with their file
    and line) and ``quarantine`` (malformed lines unchanged, with file name,
    line number and arrival). Returns the running query; with
    ``available_now`` it stops once every landed file is processed."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("_pos", F.monotonically_increasing_id()) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        # A batch is bounded by the trigger size, so its parsed lines are
        # kept for the two writes: each line is parsed once, and the filters
        # on the verdict stay above the stored rows.
        numbered = number_lines(lines).withColumn("line_no", F.col("line_no").cast("int"))
        parsed = parse_lines(numbered).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch(parsed.where("well_formed")
                         .select(*ORIGIN, *table_columns("lineorder")), target, batch_id)
            _write_batch(parsed.where(~F.col("well_formed"))
                         .select(*ORIGIN, "arrived_at", "line"), quarantine, batch_id)
        finally:
            parsed.unpersist()
            lines.unpersist()

    writer = (landed_lines(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(load_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


INGESTED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + list(table_schema("lineorder").fields))


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The rows loaded so far, without the batch partition column."""
    return (spark.read.schema(INGESTED_SCHEMA).parquet(target)
            .select(*[f.name for f in INGESTED_SCHEMA.fields]))


def stream_flat(spark: SparkSession, landing: str, customers: DataFrame, suppliers: DataFrame,
                parts: DataFrame, target: str, quarantine: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start appending the good lines of landing files, joined to the three
    dimensions, to a flat table partitioned by order year.

    Each micro-batch parses its lines, joins the good ones to the dimensions
    (static tables), checks labels and order dates (a bad row fails the
    stream) and writes the flat rows partitioned by ``period_start`` under
    its own batch partition, replacing any earlier attempt of the same batch;
    malformed lines go to ``quarantine`` the same way. Returns the running
    query.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch.drop("_split")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good = parsed.where("well_formed").select(*table_columns("lineorder"))
            flat = checked_labels(flatten(good, customers, suppliers, parts))
            flat = flat.select(*[checked_order_date() if c == "lo_orderdate" else F.col(c)
                                 for c in FLAT_COLUMNS])
            (flat.withColumn(PERIOD_COLUMN, period_start("lo_orderdate"))
             .write.mode("overwrite").option("compression", "lz4_raw")
             .partitionBy(PERIOD_COLUMN).parquet(f"{target}/{BATCH_COLUMN}={batch_id}"))
            _write_batch(parsed.where(~F.col("well_formed"))
                         .select("file_name", "arrived_at", "line"), quarantine, batch_id)
        finally:
            parsed.unpersist()

    writer = (landed_lines(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(load_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
