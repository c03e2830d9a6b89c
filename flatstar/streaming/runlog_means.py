"""Per-query mean durations of saved tests, kept current as benchmark log
rows arrive as a stream.

State is Spark's own streaming aggregation, checkpointed: one row per
(save, query) with the sum and count of its non-NULL durations and the save's
first log time so far. Late rows simply update their group. After every
micro-batch the full (small) state is published: each (table, test) keeps
only its latest save, exactly as saving a run replaces the earlier one, and
the means are rewritten to the result folder. Rewriting is idempotent, so a
replayed batch after a restart publishes the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.operators.runlog import SAVE_KEYS, TEST_KEYS
from flatstar.schemas import RUN_LOG_SCHEMA
from flatstar.streaming.ingest import MAX_FILE_AGE


def save_query_state(log: DataFrame) -> DataFrame:
    """Per (save, query): duration sum and count and the first log time."""
    return log.groupBy(*SAVE_KEYS, "query_name").agg(
        F.sum(F.col("duration_ms").cast("double")).alias("total_ms"),
        F.count("duration_ms").alias("timed"),
        F.min("created_at").alias("first_at"))


def means_from_state(state: DataFrame) -> DataFrame:
    """The latest save of every test and its per-query mean durations."""
    starts = state.groupBy(*SAVE_KEYS).agg(F.min("first_at").alias("started_at"))
    latest = (starts.groupBy(*TEST_KEYS).agg(F.max(F.struct("started_at", "run_id")).alias("m"))
              .select(F.col("m.run_id").alias("run_id"), *TEST_KEYS))
    return (state.join(latest, SAVE_KEYS, "left_semi")
            .select(*TEST_KEYS, "query_name",
                    F.when(F.col("timed") > 0, F.col("total_ms") / F.col("timed"))
                    .cast("float").alias("mean_ms")))


def stream_means(spark: SparkSession, source: str, result: str, checkpoint: str,
                 max_files_per_trigger: int = 16, available_now: bool = True):
    """Start keeping ``result`` equal to the per-query means of the saved
    log while Parquet log files land at ``source`` (a folder or file
    pattern). Returns the running query."""
    log = (spark.readStream.schema(RUN_LOG_SCHEMA)
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .option("maxFileAge", MAX_FILE_AGE).parquet(source))

    def publish(state: DataFrame, batch_id: int) -> None:
        means_from_state(state).write.mode("overwrite").parquet(result)

    writer = (save_query_state(log).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
