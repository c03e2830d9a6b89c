"""The benchmark suite: the thirteen flight queries against one flat table.

Each query runs once untimed to warm up, then ``iterations`` timed times in
query order; every run consumes the whole (small, aggregated) result. The
result of each query is written once, the timings are saved to the run log
(replacing earlier rows of the same table and test) and the per-query means
and suite totals are printed.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.operators import runlog
from flatstar.plans.flights import FLIGHTS
from flatstar.schemas import RUN_LOG_SCHEMA

RESULT_SCHEMA = "query_name string, iteration int, result_rows long, duration_ms float"


@contextmanager
def engine_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block only."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def time_query(df_factory) -> tuple[int, float]:
    """Run a freshly built query once, consuming its whole result; return
    (rows, elapsed milliseconds)."""
    start = time.perf_counter()
    rows = len(df_factory().collect())
    return rows, (time.perf_counter() - start) * 1000.0


def run_suite(spark: SparkSession, flat_factory, out: str, table_name: str, test_name: str,
              iterations: int = 3, scale: int = 1, run_id: int | None = None,
              settings: dict[str, str] | None = None, log_path: str | None = None,
              show_report: bool = True) -> DataFrame:
    """Run all thirteen queries on the flat table built by ``flat_factory``
    under these engine settings.

    Writes each query's result under ``out``/results, saves the timings to
    ``log_path`` (default ``out``/log) and returns one row per timed run.
    Stops at the first failing query.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    run_id = run_id if run_id is not None else int(time.time() * 1000)
    settings = settings or {}
    run_settings = ";".join(f"{key}={value}" for key, value in settings.items())
    timings = []
    with engine_settings(spark, settings):
        for name, (query, _, _) in FLIGHTS.items():
            time_query(lambda: query(flat_factory()))
            for i in range(1, iterations + 1):
                rows, ms = time_query(lambda: query(flat_factory()))
                timings.append((name, i, rows, ms))
            slug = name.lower().replace(" ", "_").replace(".", "_")
            query(flat_factory()).write.mode("overwrite").parquet(f"{out}/results/{slug}")
    now = _dt.datetime.now()
    log = spark.createDataFrame(
        [(run_id, table_name, test_name, scale, iterations, run_settings, name, float(ms), now)
         for name, _, _, ms in timings], RUN_LOG_SCHEMA)
    log_path = log_path or f"{out}/log"
    runlog.save_run(spark, log, log_path)
    if show_report:
        saved = runlog.read_log(spark, log_path).where(
            (F.col("table_name") == table_name) & (F.col("test_name") == test_name))
        runlog.duration_labels(saved).orderBy("query_name").show(20, truncate=False)
        runlog.suite_totals(saved).show(truncate=False)
    return spark.createDataFrame([(n, i, r, float(ms)) for n, i, r, ms in timings], RESULT_SCHEMA)


# Engine settings compared by the settings sweep: the default, and variants
# that switch off one optimisation each.
SETTING_VARIANTS = {
    "default": {},
    "no_adaptive_execution": {"spark.sql.adaptive.enabled": "false"},
    "no_parquet_filter_pushdown": {"spark.sql.parquet.filterPushdown": "false"},
    "no_vectorized_reader": {"spark.sql.parquet.enableVectorizedReader": "false"},
    "single_shuffle_partition": {"spark.sql.shuffle.partitions": "1",
                                 "spark.sql.adaptive.enabled": "false"},
}


def settings_sweep(spark: SparkSession, flat_factories: dict[int, Callable[[], DataFrame]], out: str,
                   table_name: str, iterations: int = 1,
                   variants: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Run the suite once per scale and settings variant and compare each
    query's mean with the default variant's at the same scale: (scale, setting,
    query_name, mean_ms, default_ms, ratio). ``flat_factories`` gives the flat
    table of each scale."""
    log_path = f"{out}/log"
    for scale, flat_factory in flat_factories.items():
        for label, settings in (variants or SETTING_VARIANTS).items():
            run_suite(spark, flat_factory, f"{out}/{scale}/{label}", f"{table_name}-{scale}", label, iterations,
                      scale=scale, settings=settings, log_path=log_path, show_report=False)
    means = (runlog.read_log(spark, log_path).groupBy("scale", F.col("test_name").alias("setting"), "query_name")
             .agg(F.avg("duration_ms").cast("float").alias("mean_ms")))
    base = means.where("setting = 'default'").select("scale", "query_name", F.col("mean_ms").alias("default_ms"))
    return (means.join(base, ["scale", "query_name"])
            .select("scale", "setting", "query_name", "mean_ms", "default_ms",
                    (F.col("mean_ms").cast("double") / F.col("default_ms").cast("double")).alias("ratio")))
