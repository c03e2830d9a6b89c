"""CSV export and load round trips, the feed line parser and feed jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from flatstar.schemas import table_schema
from flatstar.session import fresh_path
from flatstar.sources.csv_text import export_table, load_table, parse_lines, read_csv, read_lines, table_lines
from flatstar.sources.tables import read_table
from tests.conftest import as_multiset

GOOD = "44001,1,17,21,22,1993-04-25,1-URGENT,0,12,1444836,15222522,6,1358145,72241,2,1993-07-05,REG AIR,"


def _customers(spark):
    # Made-up dirty addresses for the test: quotes, commas, blanks, tabs, a
    # final backslash, a line break, non-Latin text, '\N', empty and NULL.
    addresses = ['12 Mill Rd, Unit 4', 'say "hi"', '  padded  ', 'tab\there', 'ends with \\',
                 'two\nlines', 'Ελληνικά 東京', '\\N', '', None, '"', ',']
    rows = [(i, f"Customer#{i:09d}", a, "PERU     1", "PERU", "AMERICA", None if i % 3 else "",
             "BUILDING") for i, a in enumerate(addresses, start=1)]
    rows.append(rows[0])
    return spark.createDataFrame(rows, table_schema("customer"))


@pytest.mark.parametrize("compression", ["none", "gzip", "bzip2"])
def test_customer_round_trip_is_exact(spark, compression):
    df = _customers(spark)
    path = export_table(df, "customer", fresh_path(spark, "cust-csv"), compression)
    back = read_csv(spark, path, "customer")
    assert as_multiset(back.collect()) == as_multiset(df.collect())


def test_export_quotes_only_when_needed(spark):
    lines = {r.line for r in table_lines(_customers(spark), "customer").collect()}
    assert '1,Customer#000000001,"12 Mill Rd, Unit 4",PERU     1,PERU,AMERICA,,BUILDING,' in lines
    assert any(',"say ""hi""",' in line for line in lines)
    assert any(',"",' in line for line in lines)


def test_exported_rows_are_one_line_each(spark):
    df = _customers(spark)
    lines = read_lines(spark, export_table(df, "customer", fresh_path(spark, "cust-lines")), "customer")
    assert as_multiset(lines.collect()) == as_multiset(table_lines(df, "customer").collect())


@pytest.mark.parametrize("multi_line", [True, False])
def test_files_with_carriage_returns_load(spark, tmp_path, multi_line):
    # Made-up customers in a file with CRLF line ends.
    path = tmp_path / "crlf.csv"
    path.write_bytes(b'1,a,"x, y",c,PERU,AMERICA,,BUILDING,\r\n2,"",z,c,PERU,AMERICA,7,"q\r",\r\n')
    got = {r.c_custkey: r for r in read_csv(spark, str(path), "customer", multi_line).collect()}
    assert (got[1].c_address, got[1].c_phone, got[1].c_mktsegment) == ("x, y", None, "BUILDING")
    assert (got[2].c_name, got[2].c_mktsegment) == ("", "q\r")
    path.write_bytes(b"1,a,b,c,PERU,AMERICA,,BUILDING,x\r\n")
    with pytest.raises(Exception, match="must be empty"):
        read_csv(spark, str(path), "customer", multi_line).collect()


def test_lineorder_round_trip(spark, sf001):
    df = read_table(spark, sf001, "lineorder")
    path = export_table(df, "lineorder", fresh_path(spark, "lo-csv"), "gzip")
    loaded = load_table(spark, path, "lineorder", fresh_path(spark, "lo-loaded"), multi_line=False)
    assert as_multiset(loaded.collect()) == as_multiset(df.collect())


def test_malformed_file_fails_and_stores_nothing(spark, tmp_path):
    src = tmp_path / "bad"
    src.mkdir()
    (src / "part-0.csv").write_text(GOOD + "\n" + GOOD.replace(",12,", ",1x,") + "\n")
    target = fresh_path(spark, "bad-load")
    with pytest.raises(Exception):
        load_table(spark, str(src), "lineorder", target, multi_line=False)
    from flatstar.sources import fs
    assert not fs.exists(spark, target)


CASES = [
    (GOOD, True), (GOOD + "\r", True), (GOOD.replace("REG AIR", '"REG, AIR"'), True),
    (GOOD.replace("1-URGENT", '""'), True), (GOOD.replace(",12,", ",,"), True),
    (GOOD.replace("1993-04-25", "1993-02-30"), False), (GOOD.replace("1993-04-25", "19930425"), False),
    (GOOD.replace(",6,", ",6.0,"), False), (GOOD[:-1], False), (GOOD + "x,", False),
    (GOOD.replace("44001", "99999999999999999999"), False),
    (GOOD.replace(",0,12", ",70000,12"), False), (GOOD.replace("1-URGENT", 'a"b'), False),
    (GOOD + "\r\r", False), ("", False),
]


def test_parser_verdicts(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "i int, line string")
    got = {r.i: r.well_formed for r in parse_lines(df).collect()}
    assert got == {i: ok for i, (_, ok) in enumerate(CASES)}


def test_parser_values(spark):
    df = spark.createDataFrame([(GOOD.replace("1-URGENT", '"a""b"').replace(",12,", ",,"),)], "line string")
    row = parse_lines(df).first()
    assert row.lo_orderpriority == 'a"b' and row.lo_quantity is None and row.lo_orderkey == 44001


def _feed_rows(spark, lines):
    import datetime as dt
    rows = [("f.0001", i, dt.datetime(2026, 3, 1), line) for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, arrived_at timestamp_ntz, line string")
