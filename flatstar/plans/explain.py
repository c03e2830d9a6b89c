"""Plans of the flight queries as they ran, with the rows and times measured."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flatstar.plans.flights import FLIGHTS
from flatstar.plans.suite import engine_settings
from flatstar.sources import fs

SCHEMA = "query_name string, result_rows long, years_read int, scanned_rows long, duration_ms float, report string"
# Without this rule, steps after an empty one stay in the plan.
_SETTINGS = {"spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"}
# Milliseconds in a unit of Spark's time metrics.
_UNITS = {"timing": 1.0, "nsTiming": 1e-6}


def _measured(node) -> dict[str, tuple[float, str]]:
    """A step's metrics as name -> (value, type)."""
    found, entries = {}, node.metrics().iterator()
    while entries.hasNext():
        entry = entries.next()
        found[entry._1()] = (entry._2().value(), entry._2().metricType())
    return found


def executed_steps(df: DataFrame) -> list[dict]:
    """Steps of the plan that ``df`` ran with, each before those that feed it: depth,
    name, rows it put out, ms (None if it has no timer) and partitions (of a scan)."""
    steps: list[dict] = []

    def walk(node, depth: int) -> int | None:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan(), depth)
        if kind.endswith("QueryStageExec"):
            return walk(node.plan(), depth)
        metrics = _measured(node)
        times = [value * _UNITS[unit] for value, unit in metrics.values() if unit in _UNITS and value > 0]
        step = {"depth": depth, "name": node.nodeName().strip(), "ms": max(times, default=None),
                "partitions": metrics["numPartitions"][0] if "numPartitions" in metrics and kind == "FileSourceScanExec" else None,
                "scan": kind == "FileSourceScanExec"}
        steps.append(step)
        children = node.children()
        below = [walk(children.apply(i), depth + 1) for i in range(children.size())]
        counted = metrics.get("numOutputRows") or metrics.get("shuffleRecordsWritten")
        # A step that doesn't count its rows puts out those that it gets.
        step["rows"] = int(counted[0]) if counted else below[0] if below else None
        return step["rows"]

    walk(df._jdf.queryExecution().executedPlan(), 0)
    return steps


def report_text(steps: list[dict]) -> str:
    """One line per step, indented below the step that it feeds."""
    return "\n".join("  " * s["depth"] + s["name"] + f": {'?' if s['rows'] is None else s['rows']} rows"
                     + ("" if s["ms"] is None else f", {s['ms']:.1f} ms") for s in steps)


def explain_suite(spark: SparkSession, flat_factory: Callable[[], DataFrame], out: str, test_name: str) -> DataFrame:
    """Run each flight query once on a stored flat table and report how it ran.

    Returns per query the result's rows, the partitions and rows read, the elapsed time
    and the report, which is also written to a file of its own in ``out``/``test_name``.
    Reports that the test left there before are moved aside, to a hidden folder beside
    it that starts with ``.<test_name>.previous-``. Stops at the first failing query.
    """
    folder, rows = f"{out.rstrip('/')}/{test_name}", []
    if fs.exists(spark, folder):
        fs.rename(spark, folder, fs.sibling(folder, "previous"))
    fs.make_folder(spark, folder)
    with engine_settings(spark, _SETTINGS):
        for name, (query, _, _) in FLIGHTS.items():
            df = query(flat_factory())
            start = time.perf_counter()
            count = len(df.collect())
            elapsed = (time.perf_counter() - start) * 1000.0
            steps = executed_steps(df)
            scans, report = [s for s in steps if s["scan"]], report_text(steps)
            fs.write_text(spark, f"{folder}/{name.lower().replace(' ', '_')}.txt", report)
            rows.append((name, count, max(s["partitions"] for s in scans), sum(s["rows"] for s in scans), elapsed, report))
    return spark.createDataFrame(rows, SCHEMA)
