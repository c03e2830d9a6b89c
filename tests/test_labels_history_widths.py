"""Suggested labels, customers as of a day, widths by scale, balanced clustering and
executed plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from flatstar.operators.labels import suggest_labels, unknown_values
from flatstar.operators.layout import scan_flat, write_flat
from flatstar.operators.widths import flat_widths, overflow_rows
from flatstar.plans import explain, jobs, maintenance
from flatstar.schemas import  NATIONS, REGIONS
from flatstar.session import fresh_path
from flatstar.sources import fs
from tests.conftest import as_multiset


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    # Misspelt labels made up for this test.
    values = [" peru ", "PERU", "IRAM", "IRAX", "IRA", "I", "", "  ", "CHIÑA", "ÑÑINA", "UNITED STATE", "united kingdon",
              "EGYPTTT", "EGYPTTTT", "INDAI", "\tIRAN", "KENIA", "KENIA", None, "ФРАНЦИЯ", "X" * 5000]
    table = spark.createDataFrame([(v,) for v in values], "c_nation string")
    lists = {"nation": NATIONS, "region": REGIONS}
    got = {r.value: r for r in suggest_labels(unknown_values([(table, "c_nation", "nation")], lists), lists).collect()}
    assert set(got) == {v for v in values if v is not None and v not in NATIONS}
    for value, r in got.items():
        meant = "".join(c.upper() if "a" <= c <= "z" else c for c in value.strip(" "))
        far = {label: edits(meant, label) if len(meant) < 100 else 99 for label in NATIONS}
        least = min(far.values())
        near = sorted(label for label in NATIONS if far[label] == least)
        assert r.row_count == values.count(value)
        if least > 2:
            assert (r.distance, r.candidates, r.suggestion) == (None, None, None)
        else:
            assert (r.distance, r.candidates, r.suggestion) == (least, "|".join(near), near[0] if len(near) == 1 else None)


def test_widths_and_values_that_do_not_fit(spark, sf0001, monkeypatch):
    flat = jobs.flat_rows(spark, sf0001).limit(20).cache()
    big = flat.withColumn("lo_orderkey", F.lit(2 ** 31)).withColumn("lo_supplycost", F.lit(-2 ** 31))
    lost = {(r.scale, r.column_name): (r.data_type, r.overflow_rows)
            for r in overflow_rows(big, {s: flat_widths(s) for s in (100, 101)}).collect()}
    assert len(lost) == 76 and lost[100, "lo_orderkey"] == ("int", 20) and lost[101, "lo_orderkey"] == ("bigint", 0)
    assert lost[100, "lo_supplycost"] == ("int", 0) and lost[100, "p_size"] == ("smallint", 0) and lost[100, "lo_orderdate"] == ("date", 0)

    stored = []
    monkeypatch.setattr(maintenance, "read_star", lambda *_: big)
    monkeypatch.setattr(maintenance, "write_flat", lambda rows, path, **kw: stored.append(write_flat(rows, path, **kw)) or path)
    report = maintenance.store_flat_by_scale(spark, sf0001).collect()
    assert {(r.scale, r.stored) for r in report} == {(100, False), (101, True)}
    assert len(stored) == 2 and stored[1].endswith("-scale-101")
    assert as_multiset(scan_flat(spark, stored[1]).collect()) == as_multiset(big.collect())


def test_reports_tell_what_ran(spark, sf0001):
    path = write_flat(jobs.flat_rows(spark, sf0001), fresh_path(spark, "flat"))
    out = fresh_path(spark, "reports")
    flat = scan_flat(spark, path)
    matching = {r.query_name: r for r in jobs.query_match_counts(spark, sf0001).collect()}
    for _ in range(2):
        rows = explain.explain_suite(spark, lambda: maintenance.read_stored(spark, path), out, "first").collect()
    assert len(rows) == 13
    for r in rows:
        assert r.result_rows == matching[r.query_name].result_rows and r.duration_ms > 0
        assert r.scanned_rows <= flat.count() and r.scanned_rows >= matching[r.query_name].matching_rows
        assert f"Scan parquet: {r.scanned_rows} rows" in " ".join(r.report.split())
    assert {r.query_name: r.years_read for r in rows}["Query 1.1"] == 1
    assert len([n for n in fs.list_names(spark, f"{out}/first") if n.endswith(".txt")]) == 13
    assert fs.read_text(spark, f"{out}/first/query_3.1.txt") == {r.query_name: r.report for r in rows}["Query 3.1"]
    with pytest.raises(Exception):
        explain.explain_suite(spark, lambda: flat.drop("lo_revenue"), out, "broken")
