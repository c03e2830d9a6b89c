"""Runnable jobs: each takes a SparkSession and a star folder and returns a
DataFrame. A star folder holds the Parquet tables ``lineorder``,
``customers``, ``suppliers``, ``parts`` and, for the ingest and report jobs,
``lineorder_feed`` and ``bench_runs``.

Jobs that store tables write below the session's shared folder
(``spark.checkpoint.dir``), each run into a fresh sub-folder, and return the
stored result read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatstar.functions import conform
from flatstar.operators import audits, feed, runlog
from flatstar.operators.flatten import flatten
from flatstar.operators.layout import (bucket_of_file, compact, files_per_bucket, read_stored, scan_flat,
                                       stored_schema, write_bucketed, write_flat)
from flatstar.operators.stats import (analyze, column_stats, distinct_estimates,
                                      register_and_analyze, union_all)
from flatstar.plans import flights, suite
from flatstar.schemas import (DELIVERY_SCHEMA, FEED_SCHEMA, FLAT_COLUMNS, LINEORDER_COLUMNS, PERIOD_COLUMN, RUN_LOG_SCHEMA,
                              STAR_TABLES, table_columns, table_schema)
from flatstar.session import fresh_path
from flatstar.sources import fs
from flatstar.sources import generate
from flatstar.sources.csv_text import export_table, load_table, read_csv, read_lines
from flatstar.streaming import ingest, runlog_means
from flatstar.sources.tables import (DEFAULT_STEMS, read_parquet_table, read_star, read_table,
                                     row_count_table, table_path, write_new)

# Narrow widths of the flat table at very large scales: foreign keys and
# money become 32-bit, the order key stays 64-bit.
_NARROWED = {"lo_custkey", "lo_partkey", "lo_suppkey", "lo_extendedprice",
             "lo_ordtotalprice", "lo_revenue", "lo_supplycost"}
NARROW_LINEORDER = T.StructType([
    T.StructField(name, T.IntegerType() if name in _NARROWED else dtype, True)
    for name, dtype in LINEORDER_COLUMNS])


def flat_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The lazily joined flat rows of a star folder."""
    t = read_star(spark, folder)
    return flatten(t["lineorder"], t["customer"], t["supplier"], t["part"])


def flight_q1_1(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q1_1(flat_rows(spark, folder))


def flight_q1_2(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q1_2(flat_rows(spark, folder))


def flight_q1_3(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q1_3(flat_rows(spark, folder))


def flight_q2_1(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q2_1(flat_rows(spark, folder))


def flight_q2_2(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q2_2(flat_rows(spark, folder))


def flight_q2_3(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q2_3(flat_rows(spark, folder))


def flight_q3_1(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q3_1(flat_rows(spark, folder))


def flight_q3_2(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q3_2(flat_rows(spark, folder))


def flight_q3_3(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q3_3(flat_rows(spark, folder))


def flight_q3_4(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q3_4(flat_rows(spark, folder))


def flight_q4_1(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q4_1(flat_rows(spark, folder))


def flight_q4_2(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q4_2(flat_rows(spark, folder))


def flight_q4_3(spark: SparkSession, folder: str) -> DataFrame:
    return flights.q4_3(flat_rows(spark, folder))


def query_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return flights.query_match_counts(flat_rows(spark, folder))


def flat_totals_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return flights.flat_totals_by_year(flat_rows(spark, folder))


# ------------------------------------------------------------ stored tables

def build_flat(spark: SparkSession, folder: str, target: str, mode: str = "errorifexists",
               every: str = "year", analyze: bool = True) -> str:
    """Denormalise a star folder into a stored flat table at ``target``.

    Labels and order dates are checked after the join, rows are written
    partitioned by order period and clustered within it, and table and
    column statistics are gathered afterwards. The clustered write is also
    the compaction: each range task writes one sorted file per period, and
    adaptive execution merges small ranges before they are written.
    """
    write_flat(read_star(spark, folder), target, mode=mode, every=every)
    if analyze:
        register_and_analyze(spark, f"flat_{uuid.uuid4().hex[:12]}", target)
    return target


def build_flat_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the flat table in a fresh folder and read it back."""
    target = build_flat(spark, folder, fresh_path(spark, "flat"))
    return scan_flat(spark, target)


def scan_flat_range(spark: SparkSession, folder: str, start: str = "1993-07-15",
                    end: str = "1994-02-14") -> DataFrame:
    """Store the flat table, then read ``start <= lo_orderdate < end`` from
    it, touching only the year partitions that overlap the range."""
    target = build_flat(spark, folder, fresh_path(spark, "flat"), analyze=False)
    return scan_flat(spark, target, start, end)


def partition_flat_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Store the flat table with monthly partitions and report each written
    partition: its first day, rows and revenue."""
    target = build_flat(spark, folder, fresh_path(spark, "flat-monthly"), every="month",
                        analyze=False)
    return (read_stored(spark, target)
            .groupBy(F.col(PERIOD_COLUMN).alias("period_start"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("lo_revenue").alias("revenue"))
            .orderBy("period_start"))


def cluster_sort_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Store the flat table clustered within each year and read it back."""
    target = build_flat(spark, folder, fresh_path(spark, "flat-clustered"), analyze=False)
    return scan_flat(spark, target)


def hash_distribute_lineorder(spark: SparkSession, folder: str, buckets: int = 64) -> DataFrame:
    """Store the fact table in ``buckets`` buckets by order key, recorded in
    the catalog, and read each row back with the bucket it is stored in."""
    table = f"lineorder_bucketed_{uuid.uuid4().hex[:12]}"
    write_bucketed(read_table(spark, folder, "lineorder"), table,
                   fresh_path(spark, "lineorder-bucketed"), "lo_orderkey", buckets)
    return spark.table(table).select(*table_columns("lineorder"),
                                     bucket_of_file().alias("bucket"))


def schema_conform_narrow(spark: SparkSession, folder: str) -> DataFrame:
    """The flat rows' fact columns cast to the narrow widths of very large flat
    tables. They are stored, so any value that does not fit fails the job,
    whatever the caller reads."""
    rows = flat_rows(spark, folder).select(*table_columns("lineorder"))
    return write_new(conform(rows, NARROW_LINEORDER), fresh_path(spark, "lineorder-narrow"))


def store_star(spark: SparkSession, tables: dict[str, DataFrame], namespace: str,
               location: str, buckets: int | None = None) -> DataFrame:
    """Create ``namespace`` and store the four star tables in it as
    zstd-compressed Parquet, each bucketed and sorted by its own key, with
    statistics gathered after each. An existing namespace is refused and left
    untouched. Returns the row count of each stored table read back."""
    if spark.catalog.databaseExists(namespace):
        raise FileExistsError(f"namespace {namespace} already exists")
    if fs.exists(spark, location):
        raise FileExistsError(f"namespace location {location} already exists")
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{location}'")
    stored = []
    for table, df in tables.items():
        key = STAR_TABLES[table][1]
        name = f"{namespace}.{table}"
        write_bucketed(df, name, f"{location}/{table}", key, n)
        analyze(spark, name)
        stored.append((table, spark.table(name)))
    return row_count_table(stored)


def store_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store a star folder's four tables in a fresh namespace."""
    namespace = f"star_{uuid.uuid4().hex[:12]}"
    tables = {t: read_table(spark, folder, t, with_filler=True) for t in STAR_TABLES}
    return store_star(spark, tables, namespace, fresh_path(spark, namespace))


# ------------------------------------------------------------------ audits

def join_orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return audits.join_orphan_audit(t["lineorder"], t["customer"], t["supplier"], t["part"])


def duplicate_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_line_audit(read_table(spark, folder, "lineorder"))


def revenue_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.revenue_rule_audit(read_table(spark, folder, "lineorder"))


def validate_dimension_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return audits.validate_dimension_labels(t["lineorder"], t["customer"], t["supplier"],
                                            t["part"])


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, minimum and maximum per column of the four star tables,
    filler columns included. The tables are also registered in the catalog with
    their statistics, for later planning."""
    for table, stem in DEFAULT_STEMS.items():
        register_and_analyze(spark, f"{stem}_{uuid.uuid4().hex[:12]}", table_path(folder, table))
    return union_all([column_stats(read_table(spark, folder, t, with_filler=True), stem)
                      for t, stem in DEFAULT_STEMS.items()])


def column_distinct_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-NULL values per column of the four star tables."""
    return union_all([distinct_estimates(read_table(spark, folder, t, with_filler=True), stem)
                      for t, stem in DEFAULT_STEMS.items()])


# ---------------------------------------------------------------- run log

def _bench_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "bench_runs", RUN_LOG_SCHEMA)


def save_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the logged saves into a log partitioned by table and test and
    read it back: each test keeps only its latest save."""
    path = fresh_path(spark, "run-log")
    runlog.save_run(spark, runlog.saved_log(_bench_runs(spark, folder)), path)
    return runlog.read_log(spark, path)


def report_query_means(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.query_means(runlog.saved_log(_bench_runs(spark, folder)))


def report_suite_totals(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.suite_totals(runlog.saved_log(_bench_runs(spark, folder)))


def report_duration_labels(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.duration_labels(runlog.saved_log(_bench_runs(spark, folder)))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.run_history(_bench_runs(spark, folder))


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.compare_with_baseline(runlog.saved_log(_bench_runs(spark, folder)))


# ------------------------------------------------------------ raw CSV text

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "lineorder_feed", FEED_SCHEMA)


def load_lineorder_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load every good landed line into a typed fact table, set malformed
    lines aside in a quarantine table, gather statistics; return the loaded
    rows with their file and line."""
    target = fresh_path(spark, "lineorder-loaded")
    good, _ = feed.load_quarantined(spark, _feed(spark, folder), target,
                                    fresh_path(spark, "lineorder-quarantine"))
    register_and_analyze(spark, f"lineorder_loaded_{uuid.uuid4().hex[:12]}", target)
    return good


def load_lineorder_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load delivered lines into a typed fact table, failing (and writing
    nothing) on the first malformed line, then gather statistics."""
    target = fresh_path(spark, "lineorder-bulk")
    files = read_parquet_table(spark, folder, "lineorder_files", DELIVERY_SCHEMA)
    loaded = write_new(feed.strict_rows(files, place="byte_offset"), target)
    register_and_analyze(spark, f"lineorder_bulk_{uuid.uuid4().hex[:12]}", target)
    return loaded


def feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return feed.file_audit(_feed(spark, folder))


def export_lineorder_csv(spark: SparkSession, folder: str, compression: str = "none") -> DataFrame:
    """Write the fact table as headerless CSV text and read the lines back."""
    path = export_table(read_table(spark, folder, "lineorder"), "lineorder",
                        fresh_path(spark, "lineorder-csv"), compression)
    return read_lines(spark, path, "lineorder")


def export_customers_csv(spark: SparkSession, folder: str, compression: str = "none") -> DataFrame:
    """Write the customer dimension as headerless CSV text, dirty addresses
    quoted as needed, and read the lines back."""
    path = export_table(read_table(spark, folder, "customer"), "customer",
                        fresh_path(spark, "customers-csv"), compression)
    return read_lines(spark, path, "customer")


# -------------------------------------------------------------- streaming

def stream_query_means(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the star folder's benchmark log through the live per-query
    means and read the published result once every row has arrived."""
    result = fresh_path(spark, "run-log-means")
    query = runlog_means.stream_means(spark, f"{folder.rstrip('/')}/bench_runs.parque[t]",
                                      result, fresh_path(spark, "run-log-means-checkpoint"))
    query.awaitTermination()
    return spark.read.parquet(result)


def ingest_landing(spark: SparkSession, landing: str, root: str,
                   max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Load every file landed so far under ``landing`` into ``root``/loaded
    and ``root``/quarantine, resuming from ``root``/checkpoint."""
    target, quarantine = f"{root}/loaded", f"{root}/quarantine"
    ingest.ingest(spark, landing, target, quarantine, f"{root}/checkpoint",
                  max_files_per_trigger).awaitTermination()
    return target, quarantine


def flatten_landing(spark: SparkSession, landing: str, folder: str, root: str) -> DataFrame:
    """Append the good lines landed under ``landing``, joined to the star
    folder's dimensions, to a streaming flat table under ``root``."""
    t = read_star(spark, folder)
    ingest.stream_flat(spark, landing, t["customer"], t["supplier"], t["part"],
                       f"{root}/flat", f"{root}/quarantine", f"{root}/checkpoint").awaitTermination()
    return spark.read.schema(stored_schema()).parquet(f"{root}/flat").select(*FLAT_COLUMNS)


def compact_ingested(spark: SparkSession, target: str, compacted: str,
                     max_files_per_year: int | None = None) -> DataFrame:
    """Rewrite a streaming load's small files into few date-ordered files
    per order year at a new location and read them back. Without a limit,
    their number follows from the input's bytes, spread over seven years."""
    loaded = ingest.read_ingested(spark, target)
    compact(loaded, compacted, "lo_orderdate", ["lo_orderkey", "lo_linenumber"],
            max_files_per_year or max(2, files_per_bucket(loaded, 7)))
    return spark.read.schema(ingest.INGESTED_SCHEMA).parquet(compacted) \
        .select(*[f.name for f in ingest.INGESTED_SCHEMA.fields])


# ------------------------------------------------------------- CSV import

def import_star(spark: SparkSession, sources: dict[str, str], namespace: str,
                location: str) -> DataFrame:
    """Load raw CSV datasets (table -> path) into a new namespace as typed
    tables, failing on any malformed line, with statistics after each.

    Each table is loaded into its own folder through a staging folder and
    registered in the catalog only once its load succeeded, so a failed
    table stores nothing. Returns each stored table's row count.
    """
    if spark.catalog.databaseExists(namespace):
        raise FileExistsError(f"namespace {namespace} already exists")
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{location}'")
    stored = []
    for table, path in sources.items():
        # Fact rows are single lines, so their files are read line by line
        # and split across tasks; dimension text may hold quoted line breaks,
        # so those files are read whole.
        load_table(spark, path, table, f"{location}/{table}", multi_line=table != "lineorder")
        name = f"{namespace}.{table}"
        spark.catalog.createTable(name, path=f"{location}/{table}", source="parquet",
                                  schema=table_schema(table))
        analyze(spark, name)
        stored.append((table, spark.table(name)))
    return row_count_table(stored)


def load_csv_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Load one table's CSV files into a fresh typed table (statistics
    gathered) and return it."""
    target = fresh_path(spark, f"{table}-loaded")
    df = load_table(spark, source, table, target)
    register_and_analyze(spark, f"{table}_{uuid.uuid4().hex[:12]}", target, columns=False)
    return df


# -------------------------------------------------------------- generator

# Order lines per unit of scale (1,500,000 orders of four lines on average).
LINES_PER_SCALE = 6_000_000


def scale_of(spark: SparkSession, folder: str) -> float:
    """The scale factor matching the star folder's fact table size."""
    return read_table(spark, folder, "lineorder").count() / LINES_PER_SCALE


def _generated(spark: SparkSession, folder: str, table: str, seed: int) -> DataFrame:
    # Only the layout of the folder's table is used, to check the columns.
    layout = read_table(spark, folder, table).columns
    df = generate.GENERATORS[table](spark, scale_of(spark, folder), seed)
    assert df.columns == layout
    return df


def generate_customers(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Customers generated at the folder's scale."""
    return _generated(spark, folder, "customer", seed)


def generate_suppliers(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return _generated(spark, folder, "supplier", seed)


def generate_parts(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return _generated(spark, folder, "part", seed)


def generate_lineorder(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return _generated(spark, folder, "lineorder", seed)


def generate_star(spark: SparkSession, scale: float, seed: int, target: str,
                  compression: str = "gzip") -> DataFrame:
    """Generate the four tables and write each as headerless CSV under a new
    folder ``target`` (compressed unless ``compression`` is "none"); return
    each table's row count read back from its files."""
    if fs.exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    written = []
    for table, make in generate.GENERATORS.items():
        path = export_table(make(spark, scale, seed), table, f"{target}/{table}", compression)
        written.append((table, read_csv(spark, path, table, multi_line=False)))
    return row_count_table(written)


def generate_star_data(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Generate the four tables at the folder's scale as compressed CSV."""
    return generate_star(spark, scale_of(spark, folder), seed, fresh_path(spark, "generated"))


# ---------------------------------------------------------- benchmarking

def benchmark_flat(spark: SparkSession, flat: str, out: str, table_name: str, test_name: str,
                   log_path: str, iterations: int = 3, scale: int = 1,
                   settings: dict[str, str] | None = None) -> DataFrame:
    """Run the thirteen queries on the stored flat table at ``flat`` under these
    engine settings. Results go below ``out``; the timings replace those of the
    same table and test in the log at ``log_path``."""
    return suite.run_suite(spark, lambda: read_stored(spark, flat), out, table_name, test_name, iterations,
                           scale=scale, settings=settings, log_path=log_path)


def run_benchmark_suite(spark: SparkSession, folder: str, iterations: int = 3,
                        test_name: str = "baseline") -> DataFrame:
    """Store the folder's flat table, then run the thirteen queries on it:
    one warm-up and ``iterations`` timed runs each, results and log saved."""
    root = fresh_path(spark, "suite")
    target = build_flat(spark, folder, f"{root}/flat")
    return benchmark_flat(spark, target, root, "flat", test_name, f"{root}/log", iterations,
                          scale=max(1, round(scale_of(spark, folder))))


def settings_sweep(spark: SparkSession, folder: str, scales: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Run the suite under each settings variant on the folder's stored flat
    table and on larger ones, which hold every row as often as the scale says,
    and compare every query's mean time with the default's."""
    root = fresh_path(spark, "settings-sweep")
    star = read_star(spark, folder)
    tables = {}
    for scale in scales:
        repeated = star["lineorder"].withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(scale)))).drop("_copy")
        tables[scale] = write_flat({**star, "lineorder": repeated}, f"{root}/flat-{scale}")
    return suite.settings_sweep(spark, {scale: lambda path=path: read_stored(spark, path)
                                        for scale, path in tables.items()}, root, "flat")


def scale_sweep(spark: SparkSession, folder: str, fractions=(0.25, 0.5, 1.0),
                seed: int = 42) -> DataFrame:
    """Generate, store, flatten and benchmark at fractions of the folder's
    scale, and report per scale and query the mean time, the result rows and
    the time per million flat rows."""
    root = fresh_path(spark, "scale-sweep")
    base = scale_of(spark, folder)
    out = None
    for k, fraction in enumerate(fractions):
        scale = base * fraction
        tables = {t: make(spark, scale, seed) for t, make in generate.GENERATORS.items()}
        star = f"{root}/star-{k}"
        for table, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{star}/{DEFAULT_STEMS[table]}.parquet")
        target = build_flat(spark, star, f"{root}/flat-{k}", analyze=False)
        flat_rows_n = read_stored(spark, target).count()
        runs = suite.run_suite(spark, lambda t=target: read_stored(spark, t), f"{root}/run-{k}",
                               f"flat-{k}", "scale", iterations=1, show_report=False)
        part = (runs.groupBy("query_name")
                .agg(F.avg("duration_ms").alias("mean_ms"), F.max("result_rows").alias("result_rows"))
                .select(F.lit(scale).alias("scale"), F.lit(flat_rows_n).alias("flat_rows"),
                        "query_name", "mean_ms", "result_rows",
                        (F.col("mean_ms") / F.lit(max(flat_rows_n, 1) / 1e6)).alias("ms_per_million_rows")))
        out = part if out is None else out.unionByName(part)
    return out
