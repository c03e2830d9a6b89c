"""Differences between two versions of a table."""

from __future__ import annotations

import random
from collections import Counter

from flatstar.operators.difference import table_difference
from flatstar.plans import maintenance
from flatstar.plans.reference_sql import reference_sql
from tests.conftest import as_multiset, duck


def test_fact_table_difference_equals_reference(spark, sf001):
    got = maintenance.fact_table_difference(spark, sf001).collect()
    assert as_multiset(got) == as_multiset(duck(sf001).execute(reference_sql()["fact_table_difference"]).fetchall())


def test_difference_turns_one_version_into_the_other(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(300)]), rng.choice([None, "a", "a ", "A"])) for _ in range(900)]
    changed = [r for r in rows if rng.random() < 0.97] + rng.choices(rows, k=20) + [(1000, "new"), (1000, "new"), (None, None)]
    before, after = (spark.createDataFrame(part, "k int, v string") for part in (rows, changed))
    left = Counter(rows)
    for r in table_difference(before, after, ["k"]).collect():
        left[r.k, r.v] += r.copies if r.change == "added" else -r.copies
        assert r.restated == (r.k in {k for k, _ in rows} and r.k in {k for k, _ in changed})
    assert +left == Counter(changed) and min(left.values()) >= 0
    swapped = {"added": "removed", "removed": "added"}
    assert sorted(map(str, [(swapped[r.change], *r[1:]) for r in table_difference(after, before, ["k"]).collect()])) == sorted(
        map(str, map(tuple, table_difference(before, after, ["k"]).collect())))
    assert table_difference(before, before.repartition(3), ["k"]).collect() == []


def test_a_value_and_a_null_that_change_places_are_a_difference(spark):
    before, after = (spark.createDataFrame([(1, *pair)], "k int, a long, b long") for pair in ((None, 7), (7, None)))
    assert sorted(map(tuple, table_difference(before, after, ["k"]).collect())) == [
        ("added", 1, True, 1, 7, None), ("removed", 1, True, 1, None, 7)]


def test_compared_rows_change_tasks_once(spark):
    before, after = (spark.range(100).selectExpr("id AS k", f"id * {n} AS v") for n in (1, 2))
    found = table_difference(before, after, ["k"])
    assert len(found.collect()) == 198
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The other steps that change tasks hold sums per range of keys.
    moves = [line for line in final.splitlines() if "Exchange hashpartitioning" in line and "hashpartitioning(_range" not in line]
    assert len(moves) == 1 and "SortMergeJoin" not in final
