"""Run-log saves and reports, audits and statistics against reference SQL
and small hand-built logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from flatstar.plans import jobs
from flatstar.schemas import RUN_LOG_SCHEMA
from flatstar.session import fresh_path
from tests.conftest import duck

WITH_SQL = ["join_orphan_audit", "duplicate_line_audit", "revenue_rule_audit",
            "validate_dimension_labels", "table_stats", "save_run_log", "report_query_means",
            "report_suite_totals", "report_duration_labels", "run_history", "compare_runs",
            "export_customers_csv", "export_lineorder_csv", "store_star_tables",
            "load_lineorder_quarantine", "feed_file_audit"]


def _log(spark, rows):
    t0 = dt.datetime(2026, 1, 1)
    data = [(run, table, test, 1, 3, "", q, d, t0 + dt.timedelta(seconds=s))
            for run, table, test, q, d, s in rows]
    return spark.createDataFrame(data, RUN_LOG_SCHEMA)


def test_distinct_estimates_within_ten_percent(spark, sf001):
    est = {(r.table_name, r.column_name): r.distinct_estimate
           for r in jobs.column_distinct_estimate(spark, sf001).collect()}
    con = duck(sf001)
    for (table, column), value in est.items():
        exact = con.execute(f"SELECT COUNT(DISTINCT {column}) FROM {table}").fetchone()[0]
        if exact == 0:
            assert value == 0
        else:
            assert abs(value - exact) <= 0.1 * exact, (table, column)


def test_distinct_estimates_edge_values(spark):
    from flatstar.operators.stats import distinct_estimates
    # Text differing only in case, trailing blank or Unicode composition is
    # distinct; NULLs and repeats add nothing; an all-NULL column gives 0.
    rows = [("a", 1, dt.date(1992, 1, 1), None), ("A", 1, None, None), ("a ", None, dt.date(1992, 1, 1), None),
            ("\u00e9", 2, dt.date(1998, 12, 31), None), ("e\u0301", 2, None, None), ("a", 3, None, None),
            (None, -32768, None, None)]
    df = spark.createDataFrame(rows, "t string, s smallint, d date, n bigint")
    got = {r.column_name: r.distinct_estimate for r in distinct_estimates(df, "x").collect()}
    assert got == {"t": 5.0, "s": 4.0, "d": 2.0, "n": 0.0}


def test_orphan_audit_counts(spark):
    from flatstar.operators.audits import orphan_audit
    lines = spark.createDataFrame([(1,), (1,), (2,), (None,), (3,)], "lo_custkey long")
    dim = spark.createDataFrame([(1,), (1,), (1,), (2,)], "c_custkey long")
    row = orphan_audit(lines, dim, "customer").first()
    assert (row.null_key_lines, row.orphan_lines, row.orphan_keys, row.extra_rows) == (1, 1, 1, 4)
