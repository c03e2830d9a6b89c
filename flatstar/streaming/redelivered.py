"""Loading order lines as they land, without those delivered again within a time limit.

Lines are the same if all their values are. The first is kept; a later one is dropped
if it arrived within the limit after the last one kept. Lines are remembered in a
table of their digests and the arrival of the last one kept. Every batch writes the
table anew, without the lines whose limit has passed, so it never holds more than
the limit's lines. What a batch does follows from its files and the table that the
batch before it left, so one that runs again gives the same.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatstar.schemas import DELIVERY_SCHEMA, table_columns, table_schema
from flatstar.sources import fs
from flatstar.sources.csv_text import parse_lines
from flatstar.streaming.ingest import BATCH_COLUMN, MAX_FILE_AGE

PLACE = ["file_name", "byte_offset", "arrived_at"]
_KEPT_SCHEMA = T.StructType([f for f in DELIVERY_SCHEMA.fields if f.name in PLACE] + table_schema("lineorder").fields)
_SEEN_SCHEMA = "line_id string, last_kept timestamp_ntz"
_ARRIVAL = "struct<arrived_at: timestamp_ntz, file_name: string, byte_offset: bigint>"


def landed_deliveries(spark: SparkSession, landing: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Stream of the raw lines, with their places, of Parquet files that land in
    ``landing``, in the order of the files' modification times."""
    return (spark.readStream.schema(DELIVERY_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))


def kept_lines(lines: DataFrame, seen: DataFrame, limit: str) -> DataFrame:
    """Decide on a batch of parsed ``lines`` by what earlier batches left in ``seen``.

    Returns per distinct line: line_id, last_kept, its values as ``row`` and the
    arrivals to keep. Of a line's copies with one arrival time only the first can
    be kept, so tasks reduce their own rows to one per line and arrival.
    """
    values = table_columns("lineorder")
    first = lines.groupBy(*values, "arrived_at").agg(F.min(F.struct("file_name", "byte_offset")).alias("place"))
    # As JSON, a NULL differs from every text; it has no field.
    arrivals = (first.select(F.sha2(F.to_json(F.struct(*values)), 256).alias("line_id"), F.struct(*values).alias("row"),
                             F.struct("arrived_at", "place.*").alias("arrival"))
                .groupBy("line_id").agg(F.any_value("row").alias("row"), F.sort_array(F.collect_list("arrival")).alias("arrivals")))
    decided = F.expr(f"""aggregate(arrivals, named_struct('last_kept', last_kept, 'kept', cast(array() AS array<{_ARRIVAL}>)),
        (done, a) -> if(done.last_kept IS NULL OR a.arrived_at > done.last_kept + INTERVAL {limit},
                        named_struct('last_kept', a.arrived_at, 'kept', array_append(done.kept, a)), done))""")
    return arrivals.join(seen, "line_id", "left").withColumn("decided", decided).select("line_id", "row", "decided.*")


def stream_new_lines(lines: DataFrame, root: str, limit: str = "12 hours", available_now: bool = True):
    """Start appending the lines of a stream that are not repeats to ``root``/lines.

    ``lines`` is a stream of raw lines with their places that brings them in order of
    arrival, such as :func:`landed_deliveries`. ``limit`` is an interval such as ``12 hours``.
    Malformed lines go to ``root``/quarantine. Returns the running query, which
    resumes after the last finished batch when started again.
    """
    spark = lines.sparkSession
    own: list[str] = []

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        before, after = (f"{root}/seen/{BATCH_COLUMN}={b}" for b in (batch_id - 1, batch_id))
        seen = spark.read.schema(_SEEN_SCHEMA).parquet(before) if batch_id else spark.createDataFrame([], _SEEN_SCHEMA)
        decided = kept_lines(parsed.where("well_formed"), seen, limit).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (parsed.where("NOT well_formed").select(*PLACE, "line")
             .write.mode("overwrite").parquet(f"{root}/quarantine/{BATCH_COLUMN}={batch_id}"))
            (decided.select("row", F.inline("kept")).select(*PLACE, "row.*")
             .write.mode("overwrite").parquet(f"{root}/lines/{BATCH_COLUMN}={batch_id}"))
            newest = parsed.agg(F.max("arrived_at").alias("newest"))
            known = decided.select("line_id", "last_kept").unionByName(seen.join(decided.select("line_id"), "line_id", "left_anti"))
            (known.join(F.broadcast(newest), F.expr(f"newest IS NULL OR last_kept + INTERVAL {limit} >= newest"))
             .select("line_id", "last_kept").write.mode("overwrite").parquet(after))
        finally:
            decided.unpersist()
            parsed.unpersist()
        # A batch that may run again needs only the table before it.
        own.append(after)
        if len(own) > 2:
            fs.delete_own(spark, own.pop(0))

    writer = lines.writeStream.foreachBatch(load_batch).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_new_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines kept so far: file_name, byte_offset, arrived_at and the fact columns."""
    return spark.read.schema(_KEPT_SCHEMA).parquet(f"{root}/lines").select(*_KEPT_SCHEMA.names)
