"""A live summary of sales per year, customer nation and manufacturer.

Order lines may be delivered again, and late; the latest version of a line
counts. One query reads landing files into a table of lines. Another keeps the
newest version of every order line as keyed state, and changes the summary by what
a newer version adds less what the one before it added. Each batch writes a new
summary into a folder of its own, so readers always find a whole one, and a batch
that runs again replaces its own files only.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from flatstar.functions import ORDER_YEAR, PROFIT
from flatstar.operators.deliveries import LINE_KEYS, VERSION
from flatstar.operators.flatten import join_dimension
from flatstar.schemas import table_columns, table_schema
from flatstar.sources import fs
from flatstar.sources.csv_text import parse_lines
from flatstar.streaming.ingest import BATCH_COLUMN, MAX_FILE_AGE, batch_limit, landed_lines, number_lines

GROUP = ["year", "c_nation", "p_mfgr"]
# Sums, and how many values each holds: a sum of none is NULL.
_MEASURES = ["line_count", "revenue", "profit", "revenues", "profits"]
_SUMMARY_SCHEMA = "year int, c_nation string, p_mfgr string, " + ", ".join(f"{m} long" for m in _MEASURES)
# A line's place in its file is its number here; it orders lines as offsets do.
_LINES_SCHEMA = T.StructType(table_schema("lineorder").fields + [
    T.StructField("arrived_at", T.TimestampType()), T.StructField("file_name", T.StringType()),
    T.StructField("byte_offset", T.LongType())])
# What the summary needs of a line. As JSON, whole numbers stay exact in pandas, NULL or not.
_FACT_SCHEMA = T.StructType([f for f in table_schema("lineorder").fields if f.name in (
    "lo_custkey", "lo_suppkey", "lo_partkey", "lo_orderdate", "lo_revenue", "lo_supplycost")])
# Order lines share state in groups: one call from Spark then handles many of them.
STATE_GROUPS = 4096
_HELD_SCHEMA = pa.schema([*((name, pa.int64()) for name in LINE_KEYS), ("arrived_at", pa.int64()), ("file_name", pa.string()),
                          ("byte_offset", pa.int64()), ("fact", pa.string())])
# State lies on the executors' disks, and a batch saves what it changed.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


def _summary_path(root: str, batch_id: int) -> str:
    return f"{root}/summary/{BATCH_COLUMN}={batch_id}"


def _sums(lines: DataFrame, customers: DataFrame, suppliers: DataFrame, parts: DataFrame) -> DataFrame:
    """What fact rows with a ``sign`` of 1 or -1 add to the summary."""
    rows = join_dimension(lines, customers.select("c_custkey", "c_nation"), "lo_custkey", "c_custkey", None)
    rows = join_dimension(rows, suppliers.select("s_suppkey"), "lo_suppkey", "s_suppkey", None)
    rows = join_dimension(rows, parts.select("p_partkey", "p_mfgr"), "lo_partkey", "p_partkey", None)
    profit = f"({PROFIT})"
    return rows.groupBy(F.expr(ORDER_YEAR).alias("year"), "c_nation", "p_mfgr").agg(*(
        F.expr(f"cast(sum({value}) as bigint)").alias(name) for name, value in zip(_MEASURES, (
            "sign", "sign * lo_revenue", f"sign * {profit}", "if(lo_revenue is null, 0, sign)", f"if({profit} is null, 0, sign)"))))


def stream_lines(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start reading the files landing in ``landing`` into ``root``/lines.

    Malformed lines, and those without order key or line number, go to
    ``root``/quarantine with their file and number. Returns the running query,
    which resumes after the last finished batch when started again.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{root}/lines/{BATCH_COLUMN}={batch_id}"
        if fs.exists(spark, target):
            return
        lines = batch.withColumn("_pos", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
        parsed = parse_lines(number_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
        good = F.col("well_formed") & F.col("lo_orderkey").isNotNull() & F.col("lo_linenumber").isNotNull()
        staged = fs.sibling(target, "staging")
        try:
            (parsed.where(~good).select("file_name", "line_no", "arrived_at", "line")
             .write.mode("overwrite").parquet(f"{root}/quarantine/{BATCH_COLUMN}={batch_id}"))
            # The lines appear all at once, last, and never change: others may be reading them.
            (parsed.where(good).withColumnRenamed("line_no", "byte_offset").select(*table_columns("lineorder"), *VERSION)
             .write.parquet(staged))
            fs.rename(spark, staged, target)
        finally:
            fs.delete_own(spark, staged)
            parsed.unpersist()
            lines.unpersist()

    fs.make_folder(spark, f"{root}/lines")
    writer = (landed_lines(spark, landing, max_files_per_trigger).writeStream.foreachBatch(load_batch)
              .option("checkpointLocation", f"{root}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _packed(lines: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(lines, _HELD_SCHEMA, preserve_index=False)
    with pa.BufferOutputStream() as sink:
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
            writer.write_table(table)
        return sink.getvalue().to_pybytes()


def _newest(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the newest version of each of a group's order lines; say what the new
    ones add and what the ones before them take back."""
    held = _HELD_SCHEMA.names
    lines = pd.concat([frame[held] for frame in frames], ignore_index=True).assign(new=True)
    if state.exists:
        before = pa.ipc.open_stream(state.get[0]).read_pandas().assign(new=False)
        # Of equal versions the last one stays, which is the one that was there.
        lines = pd.concat([lines, before], ignore_index=True)
    lines = lines.sort_values(VERSION, kind="stable")
    newest = lines.drop_duplicates(LINE_KEYS, keep="last")
    added = newest[newest["new"]]
    if len(added):
        replaced = lines[~lines["new"]].drop(newest.index[~newest["new"]])
        state.update((_packed(newest[held]),))
        yield pd.concat([added.assign(sign=1), replaced.assign(sign=-1)], ignore_index=True)[["sign", "fact"]]


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """The session's settings with these, which a query that starts meanwhile keeps."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stream_summary(spark: SparkSession, customers: DataFrame, suppliers: DataFrame, parts: DataFrame, root: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start keeping the summary of the lines that :func:`stream_lines` reads.

    Each batch reads its own lines only: the newest version of every order line is
    kept as state on the executors. Returns the running query, which resumes after
    the last finished batch when started again. Both queries may run at once.
    """
    def summarise(changes: DataFrame, batch_id: int) -> None:
        rows = changes.select("sign", F.from_json("fact", _FACT_SCHEMA).alias("fact")).select("sign", "fact.*")
        summary = _sums(rows, customers, suppliers, parts)
        if batch_id:
            summary = summary.unionByName(spark.read.schema(_SUMMARY_SCHEMA).parquet(_summary_path(root, batch_id - 1)))
        (summary.groupBy(*GROUP).agg(*(F.sum(m).alias(m) for m in _MEASURES)).where("line_count > 0")
         .write.mode("overwrite").parquet(_summary_path(root, batch_id)))

    lines = (spark.readStream.schema(_LINES_SCHEMA).option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE)
             .options(**batch_limit(max_files_per_trigger)).parquet(f"{root}/lines"))
    changes = (lines.select(*LINE_KEYS, F.unix_micros("arrived_at").alias("arrived_at"), "file_name", "byte_offset",
                            F.to_json(F.struct(*_FACT_SCHEMA.names)).alias("fact"))
               .withColumn("line_group", F.pmod(F.xxhash64(*LINE_KEYS), F.lit(STATE_GROUPS))).groupBy("line_group")
               .applyInPandasWithState(_newest, "sign int, fact string", "lines binary", "update", "NoTimeout"))
    writer = changes.writeStream.outputMode("update").foreachBatch(summarise).option("checkpointLocation", f"{root}/summary-checkpoint")
    with _settings(spark, _STATE_SETTINGS):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """The newest finished summary: year, c_nation, p_mfgr, line_count, revenue and profit."""
    finished = [int(path.rsplit("/", 2)[1].partition("=")[2]) for path in fs.list_files(spark, f"{root}/summary", "_SUCCESS")]
    rows = spark.read.schema(_SUMMARY_SCHEMA).parquet(_summary_path(root, max(finished)))
    return rows.select(*GROUP, "line_count", F.when(F.col("revenues") > 0, F.col("revenue")).alias("revenue"),
                       F.when(F.col("profits") > 0, F.col("profit")).alias("profit"))
