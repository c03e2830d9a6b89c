"""Physical layout of stored tables: date partitions, clustering, bucketing,
pruned range scans and compaction.

The stored flat table is Parquet partitioned by ``period_start``, the first
day of the year (or of another period) of ``lo_orderdate``. Inside each partition rows are
range-partitioned and sorted on the cluster keys, so each file holds one
contiguous run of the sort order and Parquet min/max statistics let filters
on region, nation, manufacturer and date skip row groups.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatstar.functions import sql_literal, sql_name
from flatstar.operators.flatten import checked_flat, flatten_arranged
from flatstar.schemas import (CLUSTER_KEYS, FLAT_COLUMNS, FLAT_END_DAY, FLAT_FIRST_DAY,
                              FLAT_SCHEMA, PERIOD_COLUMN)
from flatstar.session import freed_shuffles
from flatstar.sources import fs

# Parquet codec of the flat table: cheap to decompress for scan-heavy queries.
FLAT_CODEC = "lz4_raw"

_WIDTH = re.compile(r"(?:([1-9][0-9]*) )?(day|month|year)s?")
_FIRST = _dt.date.fromisoformat(FLAT_FIRST_DAY)
_PERIODS = "period_starts"
# What Spark names the partition of rows without a value.
NO_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _width(every: str) -> tuple[int, int]:
    """A width such as "year", "3 months" or "10 days" as (months, days); one is 0."""
    found = _WIDTH.fullmatch(every.strip().lower())
    if not found:
        raise ValueError(f"partition width must be a number of days, months or years, not {every!r}")
    n = int(found[1] or 1)
    return {"day": (0, n), "month": (n, 0), "year": (12 * n, 0)}[found[2]]


def period_start(col: str | Column, every: str = "year") -> Column:
    """First day of the period holding the date. Periods are counted from the
    first day that the flat table accepts."""
    c = F.col(col) if isinstance(col, str) else col
    months, days = _width(every)
    if days:
        passed = F.datediff(c, F.lit(_FIRST))
        return F.date_add(F.lit(_FIRST), passed - F.pmod(passed, F.lit(days)))
    passed = F.year(c) * 12 + F.month(c) - (_FIRST.year * 12 + _FIRST.month)
    return F.add_months(F.lit(_FIRST), passed - F.pmod(passed, F.lit(months)))


def period_end(start: str | Column, every: str = "year") -> Column:
    """First day after a period; the last one ends with the table's dates."""
    c = F.col(start) if isinstance(start, str) else start
    months, days = _width(every)
    following = F.date_add(c, days) if days else F.add_months(c, months)
    return F.least(following, F.lit(_dt.date.fromisoformat(FLAT_END_DAY)))


def with_period(df: DataFrame, col: str = "lo_orderdate", every: str = "year") -> DataFrame:
    """Add ``period_start`` for a partitioned write. Dates that no partition
    takes fail the write by the check in :func:`checked_flat`."""
    return df.withColumn(PERIOD_COLUMN, period_start(col, every))


def cluster_order(keys: list[str | Column] = CLUSTER_KEYS) -> list[Column]:
    """Sort order of the stored table: period first, then the cluster keys,
    ascending with NULLs last (text compares bytewise)."""
    return [(F.col(k) if isinstance(k, str) else k).asc_nulls_last() for k in [PERIOD_COLUMN, *keys]]


def cluster(df: DataFrame, keys: list[str | Column] = CLUSTER_KEYS,
            partitions: int | None = None) -> DataFrame:
    """Range-partition on (period, keys) and sort each partition the same way.

    Each task then holds one contiguous run of the global order, writes one
    sorted file per period it spans, and no period is funnelled through a
    single task: a hot period or key simply spans more ranges.
    """
    names = _key_names(keys)
    return _ranged(df, keys, partitions).sortWithinPartitions(*cluster_order(names)).select(*df.columns)


def _key_names(keys: list[str | Column]) -> list[str]:
    return [k if isinstance(k, str) else f"_key{i}" for i, k in enumerate(keys)]


def _ranged(df: DataFrame, keys: list[str | Column], partitions: int | None) -> DataFrame:
    """Deal rows to tasks by (period, keys). Keys that are expressions become columns,
    or a later sort would work them out again for every two rows that it compares."""
    names = _key_names(keys)
    df = df.withColumns({name: k for name, k in zip(names, keys) if not isinstance(k, str)})
    order = cluster_order(names)
    return df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)


def _clustered_star(star: dict[str, DataFrame], every: str, keys: list[str | Column], partitions: int | None) -> DataFrame:
    """The checked flat rows of star tables as :func:`cluster` leaves them."""
    names = _key_names(keys)
    labels = keys if all(isinstance(k, str) for k in keys) else CLUSTER_KEYS
    flat = flatten_arranged(star, labels, lambda rows: _ranged(with_period(rows, every=every), keys, partitions))
    made = [name for name in names if name not in FLAT_COLUMNS]
    return (checked_flat(flat.select(*FLAT_COLUMNS, PERIOD_COLUMN, *made))
            .sortWithinPartitions(*cluster_order(names)).drop(*made))


def _write_partitioned(df: DataFrame, path: str, codec: str, group_rows: int | None = None) -> None:
    writer = df.write.mode("errorifexists").option("compression", codec)
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    with freed_shuffles(df.sparkSession):
        writer.partitionBy(PERIOD_COLUMN).parquet(path)


def write_flat(flat: DataFrame | dict[str, DataFrame], target: str, mode: str = "errorifexists", every: str = "year",
               keys: list[str | Column] = CLUSTER_KEYS, partitions: int | None = None,
               check: bool = True, codec: str = FLAT_CODEC, group_rows: int | None = None) -> str:
    """Store flat rows at ``target``, partitioned by period and clustered. ``flat``
    is the rows, or the star tables to make them of, which sends less between tasks;
    ``keys`` are then column names, or expressions on the columns of CLUSTER_KEYS, and
    rows are always checked.

    ``mode`` is ``"errorifexists"`` (refuse an existing target) or
    ``"overwrite"`` (replace all of its content). Rows are first written to a
    staging folder beside the target with their labels and dates checked, so
    a failing check leaves nothing at a new target and an existing target
    unchanged. The staging folder is then moved into place. An existing target
    is first moved aside, to a hidden folder beside it that starts with
    ``.<name>.previous-``, and moved back if the new one can't take its place.
    It stays there for readers that still use it; the caller removes it.
    ``group_rows`` is the most rows that a Parquet row group takes.
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError("mode must be 'errorifexists' or 'overwrite'")
    target = target.rstrip("/")
    star = flat if isinstance(flat, dict) else None
    source = star["lineorder"] if star else flat
    spark = source.sparkSession
    target_exists = fs.exists(spark, target)
    if target_exists and mode == "errorifexists":
        raise FileExistsError(f"flat table {target} already exists")
    if partitions is None:
        # Large inputs need more range tasks than the session's default; for
        # others the number stays open, so small ranges are merged.
        needed = files_per_bucket(source, 1)
        partitions = needed if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else None
    if star:
        rows = _clustered_star(star, every, keys, partitions)
    else:
        rows = checked_flat(flat) if check else flat.select(*FLAT_COLUMNS)
        rows = cluster(with_period(rows, every=every), keys, partitions)
    staged = fs.sibling(target, "staging")
    try:
        _write_partitioned(rows, staged, codec, group_rows)
        previous = fs.sibling(target, "previous") if target_exists else None
        if previous:
            fs.rename(spark, target, previous)
        try:
            fs.rename(spark, staged, target)
        except Exception:
            if previous:
                fs.rename(spark, previous, target)
            raise
    finally:
        fs.delete_own(spark, staged)
    return target


def replace_periods(flat: DataFrame, target: str, periods: list[_dt.date], every: str = "year",
                    keys: list[str] = CLUSTER_KEYS, codec: str = FLAT_CODEC) -> str:
    """Replace these periods of the stored flat table ``target`` by the rows of
    ``flat``, which may have rows of these periods only; others stay as they are.

    The new partitions are written to a staging folder first. Then each old one
    is moved aside, to a hidden folder beside the table that starts with
    ``.<name>.previous-``, and the new one takes its place. If a move fails, all
    are moved back. The caller removes the folder of old partitions.
    """
    spark, target = flat.sparkSession, target.rstrip("/")
    staged, previous = fs.sibling(target, "staging"), fs.sibling(target, "previous")
    done: list[tuple[str, str]] = []

    def move(source: str, to: str) -> None:
        if fs.exists(spark, source):
            fs.rename(spark, source, to)
            done.append((source, to))

    try:
        _write_partitioned(cluster(with_period(flat, every=every), keys), staged, codec)
        fs.make_folder(spark, previous)
        try:
            for period in periods:
                name = f"{PERIOD_COLUMN}={period}"
                move(f"{target}/{name}", f"{previous}/{name}")
                move(f"{staged}/{name}", f"{target}/{name}")
        except Exception:
            for source, to in reversed(done):
                fs.rename(spark, to, source)
            raise
    finally:
        fs.delete_own(spark, staged)
    return target


def stored_schema() -> T.StructType:
    return T.StructType(FLAT_SCHEMA.fields + [T.StructField(PERIOD_COLUMN, T.DateType(), True)])


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """A stored flat table with its partition column, fixed schema. The column's
    metadata lists the first days of the table's partitions, whatever their width."""
    periods = [name.partition("=")[2] for name in fs.list_folders(spark, path) if name.startswith(f"{PERIOD_COLUMN}=")]
    return with_known_periods(spark.read.schema(stored_schema()).option("basePath", path).parquet(path), periods)


def stored_table(spark: SparkSession, name: str) -> DataFrame:
    """As :func:`read_stored`, for a stored flat table by its catalog name."""
    return with_known_periods(spark.table(name), [r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()])


def with_known_periods(stored: DataFrame, periods: list[str]) -> DataFrame:
    return stored.withMetadata(PERIOD_COLUMN, {_PERIODS: sorted(p for p in periods if p != NO_PARTITION)})


def period_range(stored: DataFrame, start: _dt.date | None, end: _dt.date | None) -> str:
    """SQL for the partitions that can hold order dates from ``start`` on and before
    ``end``. The partition with ``start`` in it is the last one that begins by then;
    if the table's partitions aren't known, none is left out at that end."""
    known = stored.schema[PERIOD_COLUMN].metadata.get(_PERIODS, [])
    first = max((p for p in known if start is not None and p <= start.isoformat()), default=None)
    bounds = [] if first is None else [f"{sql_name(PERIOD_COLUMN)} >= {sql_literal(_dt.date.fromisoformat(first))}"]
    return " AND ".join(bounds + ([] if end is None else [f"{sql_name(PERIOD_COLUMN)} < {sql_literal(end)}"])) or "TRUE"


def _as_date(value: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def scan_flat(spark: SparkSession, path: str, start: str | _dt.date | None = None,
              end: str | _dt.date | None = None) -> DataFrame:
    """Read a stored flat table, optionally for ``start <= lo_orderdate < end``.

    Spark prunes partitions only from filters on the partition column, so the
    date range is turned into bounds on ``period_start`` and the exact date
    filter is kept as well. The result has the 38 flat columns.
    """
    df = read_stored(spark, path)
    s, e = (None if day is None else _as_date(day) for day in (start, end))
    rows = df.where(period_range(df, s, e))
    if s is not None:
        rows = rows.where(F.col("lo_orderdate") >= F.lit(s))
    if e is not None:
        rows = rows.where(F.col("lo_orderdate") < F.lit(e))
    return rows.select(*FLAT_COLUMNS)


# Bytes each task should write when a bucketed table is stored.
BUCKET_FILE_BYTES = 512 * 1024 * 1024


def files_per_bucket(df: DataFrame, buckets: int,
                     file_bytes: int = BUCKET_FILE_BYTES) -> int:
    """How many files each bucket should be written as, so that each writing
    task handles about ``file_bytes`` of input (1 for small inputs or inputs
    not read from files)."""
    files = df.inputFiles()
    if not files:
        return 1
    total = fs.total_bytes(df.sparkSession, files)
    return max(1, -(-total // (buckets * file_bytes)))


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int,
                   sort: bool = True, codec: str = "zstd",
                   files_each: int | None = None) -> str:
    """Store ``df`` as catalog table ``table`` at ``path`` in ``buckets``
    hash buckets on ``key``.

    Rows are first shuffled by the bucket hash into ``buckets * files_each``
    partitions. The hash modulo a multiple of the bucket count keeps its
    residue, so every partition holds rows of exactly one bucket: each task
    writes one file, and a large bucket is written by ``files_each`` tasks in
    parallel instead of one (by default sized from the input's bytes). The
    bucket spec is recorded in the catalog, which lets later joins and
    aggregations on ``key`` skip their shuffle.
    """
    k = files_each or files_per_bucket(df, buckets)
    writer = (df.repartition(buckets * k, key).write.mode("errorifexists")
              .option("compression", codec).option("path", path)
              .bucketBy(buckets, key))
    if sort:
        writer = writer.sortBy(key)
    writer.saveAsTable(table)
    return table


def bucket_of_file() -> Column:
    """Bucket number of the file a row was read from (``..._00042.c000...``)."""
    return F.regexp_extract(F.input_file_name(), r"_(\d{5})(?:\.c\d+)?(?:\.[a-z0-9_]+)*\.parquet$", 1) \
        .cast("int")


def compact(df: DataFrame, target: str, date_col: str, tie_keys: list[str],
            max_files_per_year: int, codec: str = "zstd") -> str:
    """Rewrite the many small files read by ``df`` into few date-ordered
    files at a new location ``target``; the source is only read.

    Each order year is cut into at most ``max_files_per_year`` slices at
    approximate quantiles of the date (one small distributed aggregate; the
    cut table has one row per year). Rows are shuffled by (year, slice), so a
    slice is written by exactly one task as one file, sorted on the date then
    ``tie_keys``, NULL dates last. Output is partitioned by ``order_year``.
    """
    if max_files_per_year < 1:
        raise ValueError("max_files_per_year must be at least 1")
    spark = df.sparkSession
    if fs.exists(spark, target):
        raise FileExistsError(f"compaction target {target} already exists")
    columns = df.columns
    day = F.datediff(F.col(date_col), F.lit(_dt.date(1970, 1, 1)))
    df = df.withColumn("order_year", F.year(date_col))
    k = max_files_per_year
    cuts = (df.where(F.col(date_col).isNotNull())
            .groupBy("order_year")
            .agg(F.percentile_approx(day, [i / k for i in range(1, k)] or [0.5], 10000)
                 .alias("_cuts")))
    if k == 1:
        cuts = cuts.withColumn("_cuts", F.array().cast("array<int>"))
    # One row per year: a bounded table, safe to broadcast.
    sliced = (df.join(F.broadcast(cuts), "order_year", "left")
              .withColumn("_slice", F.coalesce(
                  F.size(F.filter("_cuts", lambda c: c <= day)), F.lit(0)))
              .drop("_cuts"))
    order = [F.col(date_col).asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_keys]
    staged = fs.sibling(target, "staging")
    try:
        (sliced.repartition("order_year", "_slice")
         .sortWithinPartitions("order_year", "_slice", *order)
         .drop("_slice")
         .select(*columns, "order_year")
         .write.mode("errorifexists").option("compression", codec)
         .partitionBy("order_year").parquet(staged))
        fs.rename(spark, staged, target)
    finally:
        fs.delete_own(spark, staged)
    return target
