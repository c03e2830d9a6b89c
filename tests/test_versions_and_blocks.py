"""Versions of the flat table, and what filters skip of its row groups."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatstar.functions import between
from flatstar.operators.layout import read_stored, scan_flat, stored_table, write_flat
from flatstar.operators.stats import register_and_analyze
from flatstar.plans import flights, jobs, maintenance
from flatstar.session import fresh_path
from flatstar.sources import fs
from tests.conftest import as_multiset


@pytest.fixture(scope="module")
def flat(spark, sf0001):
    return jobs.flat_rows(spark, sf0001).cache()


@pytest.mark.parametrize("width", ["10 days", "3 months", "year", "2 years"])
def test_flights_and_scans_are_right_at_any_partition_width(spark, flat, width):
    path = write_flat(flat, fresh_path(spark, "flat-width"), every=width)
    name = register_and_analyze(spark, f"flat_{path.rsplit('-', 1)[1]}", path)
    for query in (flights.q1_1, flights.q1_2, flights.q3_4, flights.q4_2):
        expected = as_multiset(query(flat).collect())
        assert as_multiset(query(read_stored(spark, path)).collect()) == expected
        assert as_multiset(query(stored_table(spark, name)).collect()) == expected
    exact = flat.where("lo_orderdate >= '1993-07-15' AND lo_orderdate < '1994-02-14'")
    assert as_multiset(scan_flat(spark, path, "1993-07-15", "1994-02-14").collect()) == as_multiset(exact.collect())


def test_block_skipping_counts(spark, sf0001):
    rows = maintenance.flat_block_skipping(spark, sf0001, group_rows=50).collect()
    matches = {r.query_name: r.matching_rows for r in jobs.query_match_counts(spark, sf0001).collect()}
    assert len(rows) == 26 and {r.layout for r in rows} == {"clustered", "unclustered"}
    for r in rows:
        assert r.groups_read + r.groups_skipped == r.row_groups and r.matching_rows == matches[r.query_name]
        assert r.matching_rows <= r.rows_read <= r.total_rows
    read = {layout: sum(r.rows_read for r in rows if r.layout == layout) for layout in ("clustered", "unclustered")}
    assert read["clustered"] < read["unclustered"]
