"""The live sales summary: restated, late and malformed lines over several runs."""

from __future__ import annotations

import os

from flatstar.schemas import table_schema
from flatstar.streaming.sales_summary import read_summary, stream_lines, stream_summary


# Made up: order lines as a landed file holds them.
def _line(order, revenue, customer=1):
    return f"{order},1,{customer},1,1,1995-03-04,5-LOW,0,1,100,100,0,{revenue},60,0,1995-04-04,AIR,\n"


def test_later_versions_take_back_earlier_ones(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "root")
    landing.mkdir()
    customers = spark.createDataFrame([(1, *"abc", "CHINA", *"def"), (2, *"abc", "JAPAN", *"def")], table_schema("customer"))
    suppliers = spark.createDataFrame([(1, *"abcdef")], table_schema("supplier"))
    parts = spark.createDataFrame([(1, "a", "MFGR#1", *"bcde", 1, "f")], table_schema("part"))

    def land(name, arrived, text):
        (landing / name).write_text(text)
        os.utime(landing / name, (arrived, arrived))

    read = []

    def summary():
        stream_lines(spark, str(landing), root, max_files_per_trigger=1).awaitTermination()
        query = stream_summary(spark, customers, suppliers, parts, root)
        query.awaitTermination()
        read.append(sum(p.numInputRows for p in query.recentProgress))
        return sorted(tuple(r)[1:] for r in read_summary(spark, root).collect())

    land("b", 2000, _line(1, 100) + _line(2, 50) + "no line\n" + _line("", 7))
    assert summary() == [("CHINA", "MFGR#1", 2, 150, 30)]
    # An older file that lands later changes nothing but what only it has.
    land("a", 1000, _line(1, 999) + _line(3, ""))
    assert summary() == [("CHINA", "MFGR#1", 3, 150, 30)]
    # Restated lines move to another group, and a group without lines goes.
    land("c", 3000, _line(1, 80, 2) + _line(2, 1, 2) + _line(3, "", 2) + _line(2, "", 2))
    land("d", 4000, _line(1, "", 2))
    assert summary() == [("JAPAN", "MFGR#1", 3, None, None)]
    assert sorted(r.line for r in spark.read.parquet(f"{root}/quarantine").collect()) == [_line("", 7).strip(), "no line"]
    # Every run reads the lines that are new, whatever came before.
    assert read == [2, 2, 5]
