"""Column histograms against the sorted columns."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from flatstar.plans import jobs, maintenance
from flatstar.schemas import FLAT_COLUMNS


def check(rows, columns):
    found = defaultdict(dict)
    for r in rows:
        assert r.value_rows == len(columns[r.column_name]) and r.percent not in found[r.column_name]
        found[r.column_name][r.percent] = r.value
    assert set(found) == {name for name, values in columns.items() if values}
    for name, by_percent in found.items():
        values = sorted(columns[name], key=lambda v: v.encode() if isinstance(v, str) else v)
        keys = [v.encode() if isinstance(v, str) else v for v in values]
        key_of, n, before = {str(v): k for v, k in zip(values, keys)}, len(values), None
        assert sorted(by_percent) == list(range(101))
        assert by_percent[0] == str(values[0]) and by_percent[100] == str(values[-1])
        for percent in range(101):
            key = key_of[by_percent[percent]]
            assert 100 * bisect_left(keys, key) <= (percent + 1) * n and 100 * bisect_right(keys, key) >= (percent - 1) * n
            assert before is None or before <= key
            before = key


def test_flat_columns_within_one_percent(spark, sf001):
    flat = jobs.flat_rows(spark, sf001).toPandas()
    columns = {c: [v.item() if hasattr(v, "item") else v for v in flat[c].dropna()] for c in FLAT_COLUMNS}
    columns = {c: [int(v) if isinstance(v, float) else v for v in values] for c, values in columns.items()}
    check(maintenance.flat_column_histograms(spark, sf001).collect(), columns)
