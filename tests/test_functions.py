"""Predicates written as SQL text select exactly the rows their values name."""

from __future__ import annotations

import datetime as dt

from flatstar.functions import between, during, eq, lt, one_of, sql_literal, where


def test_text_literals_match_byte_for_byte(spark):
    values = ["ASIA", "it's", "back\\slash", "\\'", "say \"hi\"", "Ελληνικά 東京", "\\n", "", "a b "]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(99, None)], "i int, t string")
    for i, v in enumerate(values):
        assert [r.i for r in where(df, eq("t", v)).collect()] == [i], v
    got = sorted(r.i for r in where(df, one_of("t", values[:3])).collect())
    assert got == [0, 1, 2]


def test_numeric_and_date_literals(spark):
    rows = [(1, 2**40, dt.date(1993, 12, 31)), (2, -5, dt.date(1994, 1, 1)), (3, None, None)]
    df = spark.createDataFrame(rows, "i smallint, n bigint, d date")
    assert [r.i for r in where(df, eq("n", 2**40)).collect()] == [1]
    assert [r.i for r in where(df, lt("i", 2), between("n", -2**41, 2**41)).collect()] == [1]
    assert [r.i for r in where(df, during("d", "1994-01-01", "1995-01-01")).collect()] == [2]
    assert sql_literal(dt.date(1994, 2, 7)) == "DATE'1994-02-07'"
    assert where(df).count() == 3


def test_count_where_counts_rows_passing_all(spark):
    from flatstar.functions import count_where
    df = spark.createDataFrame([(1, "A"), (1, "A"), (2, None), (None, "A")], "k int, t string")
    assert count_where(df, eq("t", "A")).first().rows == 3
    assert count_where(df, eq("t", "A"), eq("k", 1)).first().rows == 2
    assert count_where(df, eq("t", "zzz")).first().rows == 0
    assert count_where(df).first().rows == 4


def test_text_literals_under_either_escape_setting(spark):
    values = ["it's", "back\\slash", "\\'", "plain"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    key = "spark.sql.parser.escapedStringLiterals"
    before = spark.conf.get(key)
    try:
        for setting in ("true", "false"):
            spark.conf.set(key, setting)
            for i, v in enumerate(values):
                assert [r.i for r in where(df, eq("t", v)).collect()] == [i], (setting, v)
    finally:
        spark.conf.set(key, before)


def test_quoted_text_filter_reaches_parquet(spark, capsys):
    from flatstar.session import fresh_path
    path = fresh_path(spark, "lit")
    spark.createDataFrame([("it's",), ("x",)], "t string").write.parquet(path)
    df = where(spark.read.parquet(path), eq("t", "it's"))
    df.explain()
    assert "PushedFilters: [IsNotNull(t), EqualTo(t,it's)]" in capsys.readouterr().out
    assert [r.t for r in df.collect()] == ["it's"]
