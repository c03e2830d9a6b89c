"""Jobs that keep stored star and flat tables up to date and derive others from
them. As in :mod:`flatstar.plans.jobs`, jobs that take a star folder store their
tables below the session's shared folder and return what they stored."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.functions import ORDER_YEAR, PROFIT, conform
from flatstar.operators import history, labels, runlog, versions
from flatstar.operators.balanced import balanced_key, groups_per_value
from flatstar.operators.blocks import groups_read, row_groups
from flatstar.operators.cube import drilldown_cube as cube_of
from flatstar.operators.deliveries import LINE_KEYS, delivered_lines, merge_lines, without_delivered
from flatstar.operators.difference import table_difference
from flatstar.operators.flatten import checked_flat, flatten
from flatstar.operators.frequent import frequent_values as frequent_in
from flatstar.operators.histograms import column_histograms
from flatstar.operators.layout import period_end, read_stored, replace_periods, scan_flat, stored_table, write_flat
from flatstar.operators.repair import repair_customers as repaired_and_set_aside
from flatstar.operators.stats import catalog_stats, register_and_analyze
from flatstar.operators.widths import flat_widths, overflow_rows
from flatstar.plans import explain, flights, suite
from flatstar.plans.jobs import flat_rows
from flatstar.schemas import (CUSTOMER_CHANGE_SCHEMA, DELIVERY_SCHEMA, FLAT_COLUMNS, FLAT_SCHEMA, MANUFACTURERS, NATIONS,
                              PERIOD_COLUMN, REGIONS)
from flatstar.session import fresh_path
from flatstar.sources.tables import DEFAULT_STEMS, read_parquet_table, read_star, read_table, write_new


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered order-line files, with their places."""
    return read_parquet_table(spark, folder, "lineorder_files", DELIVERY_SCHEMA)


def merge_lineorder_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact table as it is after the delivered files: the latest version
    of each delivered order line replaces what the table had of it."""
    delivered = write_new(delivered_lines(delivered_files(spark, folder)), fresh_path(spark, "lines-delivered"))
    target = fresh_path(spark, "lineorder-merged")
    merged = write_new(merge_lines(read_table(spark, folder, "lineorder"), delivered), target)
    register_and_analyze(spark, f"lineorder_merged_{uuid.uuid4().hex[:12]}", target)
    return merged


def refresh_flat(spark: SparkSession, target: str, files: DataFrame, customers: DataFrame,
                 suppliers: DataFrame, parts: DataFrame) -> DataFrame:
    """Carry delivered order lines into the stored flat table at ``target``, which
    is partitioned by year.

    Only delivered lines are joined to the dimensions and checked, and only years
    with a change are written. Returns per year the rows before, removed, added
    and after, and the revenue after.
    """
    delivered = write_new(delivered_lines(files), fresh_path(spark, "lines-delivered"))
    added = write_new(checked_flat(flatten(delivered, customers, suppliers, parts)), fresh_path(spark, "flat-added"))
    keys, stored, year = delivered.select(*LINE_KEYS), read_stored(spark, target), F.expr(ORDER_YEAR).alias("year")
    old = (stored.select(*LINE_KEYS, year).join(keys.withColumn("_delivered", F.lit(1)), LINE_KEYS, "left").groupBy("year")
           .agg(F.count("*").alias("before"), F.count("_delivered").alias("removed"), F.lit(0).cast("long").alias("added")))
    new = added.groupBy(year).agg(F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("removed"),
                                  F.count("*").alias("added"))
    changes = write_new(old.unionByName(new).groupBy("year").agg(*(F.sum(c).alias(c) for c in ("before", "removed", "added"))),
                        fresh_path(spark, "flat-changes"))
    # The table accepts the order dates of seven years, so these are seven rows at most.
    years = [_dt.date(r.year, 1, 1) for r in changes.where("removed + added > 0").orderBy("year").collect()]
    if years:
        kept = without_delivered(stored.where(F.col(PERIOD_COLUMN).isin(years)), delivered).select(*FLAT_COLUMNS)
        replace_periods(kept.unionByName(added), target, years)
        register_and_analyze(spark, f"flat_{uuid.uuid4().hex[:12]}", target)
    revenue = scan_flat(spark, target).groupBy(year).agg(F.sum("lo_revenue").alias("revenue_after"))
    return changes.join(revenue, "year", "left").select(
        "year", F.col("before").alias("rows_before"), F.col("removed").alias("rows_removed"), F.col("added").alias("rows_added"),
        F.expr("before - removed + added").alias("rows_after"), "revenue_after")


def publish_flat_table(spark: SparkSession, folder: str, name: str = "sales_flat") -> DataFrame:
    """Store the flat table under a catalog name and return the statistics that the
    catalog keeps for its columns. A name that is taken is refused. By its name
    the table also has its partition column."""
    if spark.catalog.tableExists(name):
        raise FileExistsError(f"table {name} already exists")
    register_and_analyze(spark, name, write_flat(read_star(spark, folder), fresh_path(spark, "flat")))
    return catalog_stats(spark, name, FLAT_COLUMNS)


def partition_flat_interval(spark: SparkSession, folder: str, widths: tuple[str, ...] = ("3 months", "10 days")) -> DataFrame:
    """Store the flat table once per partition width and report each partition."""
    star, report = read_star(spark, folder), None
    for width in widths:
        target = write_flat(star, fresh_path(spark, "flat-interval"), every=width)
        part = (read_stored(spark, target).groupBy(PERIOD_COLUMN)
                .agg(F.count("*").alias("row_count"), F.sum("lo_revenue").alias("revenue"))
                .select(F.lit(width).alias("width"), PERIOD_COLUMN, period_end(PERIOD_COLUMN, width).alias("period_end"),
                        "row_count", "revenue"))
        report = part if report is None else report.unionByName(part)
    return report


def drilldown_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store revenue and profit for every drill-down step of a star folder."""
    return write_new(cube_of(flat_rows(spark, folder)), fresh_path(spark, "cube"))


def frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the values that at least one row in a hundred has, per
    column of the four star tables. Those of the fact table's keys can be given to
    :func:`flatstar.operators.flatten.flatten`."""
    report = None
    for table, stem in DEFAULT_STEMS.items():
        part = write_new(frequent_in(read_table(spark, folder, table, with_filler=True), stem), fresh_path(spark, f"{stem}-frequent"))
        report = part if report is None else report.unionByName(part)
    return report


def flat_column_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Store the flat table and, beside it, a histogram of each of its columns."""
    target = write_flat(read_star(spark, folder), fresh_path(spark, "flat"))
    return write_new(column_histograms(scan_flat(spark, target)), f"{target}-histograms")


def fact_table_difference(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines that differ between the fact table and the one with the
    delivered lines merged in."""
    return table_difference(read_table(spark, folder, "lineorder"), merge_lineorder_files(spark, folder), LINE_KEYS)


def repair_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the repaired customer dimension, and the rows set aside beside it."""
    repaired, set_aside = repaired_and_set_aside(read_table(spark, folder, "customer"))
    write_new(set_aside, fresh_path(spark, "customers-quarantine"))
    return write_new(repaired, fresh_path(spark, "customers-repaired"))


def benchmark_table(spark: SparkSession, table: str, log_path: str, test_name: str, scale: int, iterations: int,
                    settings: dict[str, str]) -> DataFrame:
    """Run the thirteen queries on the flat table that the catalog knows as
    ``table``, under these settings, and save the timings to an existing log.
    Returns the rows it added, each with the result's rows and the log's size."""
    runs = suite.run_suite(spark, lambda: stored_table(spark, table), fresh_path(spark, "benchmark"), table, test_name, iterations,
                           scale=scale, settings=settings, log_path=log_path)
    log = runlog.read_log(spark, log_path)
    saved = log.where((F.col("table_name") == table) & (F.col("test_name") == test_name)).first()
    return runs.select(F.lit(table).alias("table_name"), F.lit(test_name).alias("test_name"), F.lit(scale).alias("scale"),
                       F.lit(iterations).alias("iterations"), F.lit(saved.run_settings).alias("run_settings"), "query_name",
                       "iteration", "result_rows", "duration_ms",
                       F.lit(str(saved.created_at)).cast("timestamp_ntz").alias("created_at"),
                       F.lit(log.count()).cast("long").alias("log_rows"))


def flat_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the flat table, then a version with the delivered lines merged in, and
    restore the first. Returns rows, revenue and profit per version and year."""
    root, t = fresh_path(spark, "flat-versions"), read_star(spark, folder)
    first = versions.publish(spark, t, root)
    versions.publish(spark, {**t, "lineorder": merge_lineorder_files(spark, folder)}, root)
    versions.restore(spark, root, first)
    current, report = versions.current_version(spark, root), None
    for version in versions.versions(spark, root):
        part = versions.read_version(spark, root, version).groupBy(F.expr(ORDER_YEAR).alias("year")).agg(
            F.count("*").alias("row_count"), F.sum("lo_revenue").alias("revenue"), F.expr(f"sum({PROFIT})").alias("profit"))
        part = part.select(F.lit(version).alias("version"), "*", F.lit(version == current).alias("is_current"))
        report = part if report is None else report.unionByName(part)
    return report


# Small enough that a year of a small table has several row groups.
SKIPPING_GROUP_ROWS = 10_000


def flat_block_skipping(spark: SparkSession, folder: str, group_rows: int = SKIPPING_GROUP_ROWS) -> DataFrame:
    """Store the flat table twice, clustered and in order of the order key, and count
    per flight query the row groups that its filter reads and skips."""
    star = read_star(spark, folder)
    clustered = write_flat(star, fresh_path(spark, "flat-clustered"), group_rows=group_rows)
    unclustered = write_flat(star, fresh_path(spark, "flat-unclustered"), keys=["lo_orderkey"], group_rows=group_rows)
    filters = {name: make_filter(None) for name, (_, make_filter, _) in flights.FLIGHTS.items()}
    matching, report = flights.query_match_counts(read_stored(spark, clustered)).select("query_name", "matching_rows"), None
    for layout, path in (("clustered", clustered), ("unclustered", unclustered)):
        part = groups_read(row_groups(spark, path, FLAT_SCHEMA), filters).join(matching, "query_name").select(
            F.lit(layout).alias("layout"), "query_name", "row_groups", "groups_read", "groups_skipped", "total_rows", "rows_read", "matching_rows")
        report = part if report is None else report.unionByName(part)
    return report


def cluster_flat_balanced(spark: SparkSession, folder: str, group_rows: int = SKIPPING_GROUP_ROWS) -> DataFrame:
    """Store the flat table sorted by its cluster keys and balanced between them, and
    count per key how many row groups a filter on one value reads, over all values."""
    star, report = read_star(spark, folder), None
    paths = {"sorted": write_flat(star, fresh_path(spark, "flat-sorted"), group_rows=group_rows)}
    key = balanced_key(scan_flat(spark, paths["sorted"]))
    paths["balanced"] = write_flat(star, fresh_path(spark, "flat-balanced"), keys=[key], group_rows=group_rows)
    for layout, path in paths.items():
        part = groups_per_value(scan_flat(spark, path), row_groups(spark, path, FLAT_SCHEMA)).select(
            F.lit(layout).alias("layout"), "column_name", "distinct_values", "row_groups", "groups_read")
        report = part if report is None else report.unionByName(part)
    return report


def customer_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "customer_changes", CUSTOMER_CHANGE_SCHEMA)


def suggest_labels(spark: SparkSession, folder: str) -> DataFrame:
    """For each nation, region and manufacturer outside its closed list, the valid
    label it was most likely meant to be."""
    t, lists = read_star(spark, folder), {"nation": NATIONS, "region": REGIONS, "mfgr": MANUFACTURERS}
    customers = [t["customer"], customer_changes(spark, folder)]
    columns = [(table, f"c_{name}", name) for table in customers for name in ("nation", "region")]
    columns += [(t["supplier"], "s_nation", "nation"), (t["supplier"], "s_region", "region"), (t["part"], "p_mfgr", "mfgr")]
    return labels.suggest_labels(labels.unknown_values(columns, lists), lists)


def build_flat_as_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Store the flat table with each customer as they were on the day of the order, and
    read it back. Changes with unknown labels are stored beside it and don't count."""
    t, target = read_star(spark, folder), fresh_path(spark, "flat-as-ordered")
    changes, set_aside = history.split_changes(customer_changes(spark, folder))
    write_new(set_aside, f"{target}-quarantine")
    periods = write_new(history.customer_periods(t["customer"], changes), fresh_path(spark, "customer-periods"))
    return scan_flat(spark, write_flat(history.flatten_as_ordered(t["lineorder"], periods, t["supplier"], t["part"]), target))


def store_flat_by_scale(spark: SparkSession, folder: str, scales: tuple[int, ...] = (100, 101)) -> DataFrame:
    """Store the flat table once per scale with the integer widths of that scale, unless
    a value doesn't fit, and report the values that don't, per scale and column.

    The rows are joined and checked once, in a table with full widths that the others
    are made from.
    """
    target, schemas = fresh_path(spark, "flat"), {scale: flat_widths(scale) for scale in scales}
    flat = scan_flat(spark, write_flat(read_star(spark, folder), target))
    report = write_new(overflow_rows(flat, schemas), f"{target}-overflow")
    fits = report.groupBy("scale").agg(F.max("overflow_rows").alias("most")).select("scale", (F.col("most") == 0).alias("stored"))
    for scale in (r.scale for r in fits.where("stored").collect()):
        write_flat(conform(flat, schemas[scale]), f"{target}-scale-{scale}", check=False)
    return report.join(F.broadcast(fits), "scale")


def explain_benchmark_suite(spark: SparkSession, folder: str, test_name: str = "flights") -> DataFrame:
    """Store the flat table, run each flight query on it once and report the plan that
    it ran with, with the rows and times measured."""
    target = write_flat(read_star(spark, folder), fresh_path(spark, "flat"))
    return explain.explain_suite(spark, lambda: read_stored(spark, target), fresh_path(spark, "reports"), test_name)
