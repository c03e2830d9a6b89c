"""Loading lines as they land, without those delivered again within the limit."""

from __future__ import annotations

import datetime as dt

import pytest

from flatstar.schemas import DELIVERY_SCHEMA
from flatstar.session import fresh_path
from flatstar.sources import fs
from flatstar.streaming.redelivered import landed_deliveries, read_new_lines, stream_new_lines

START = dt.datetime(2026, 1, 1, 0, 0, 0, 123456)


def line(order, mode="AIR", key="7"):
    return f"{order},1,{key},3,4,1995-01-02,5-LOW,0,10,1000,5000,5,950,60,2,1995-02-02,{mode},"


def land(spark, landing, number, rows):
    part = f"{landing}-{number}"
    spark.createDataFrame(rows, DELIVERY_SCHEMA).coalesce(1).write.parquet(part)
    fs.make_folder(spark, landing)
    target = f"{landing}/{number:03}.parquet"
    fs.rename(spark, fs.list_files(spark, part)[0], target)
    fs.set_modified(spark, target, 1000 * (number + 1))


# Hours after the start at which lines arrive, and the lines; made up for this test.
DELIVERIES = [
    (0, [line(1), line(2), line(1), "no order line", line(3, '""'), line(3, "")]),
    (5, [line(1), line(2, "AIR "), line(4, key="")]),
    (12, [line(1), line(2), line(3, "")]),
    (12.5, [line(1), line(4, key="")]),
    (13, [line(1), line(2)]),
    (24.5, [line(1)]),
    (40, [line(1), line(2), "1,2"]),
]


def expected():
    last, kept = {}, []
    for number, (hour, lines) in enumerate(DELIVERIES):
        for place, text in enumerate(lines):
            if text.count(",") < 5 or "no order" in text:
                continue
            if text not in last or hour - last[text] > 12:
                last[text] = hour
                kept.append((f"f{number}.csv", place, START + dt.timedelta(hours=hour)))
    return sorted(kept)


@pytest.mark.parametrize("together, restart", [(1, False), (3, True), (100, False)])
def test_repeats_within_the_limit_are_dropped_however_files_are_grouped(spark, together, restart):
    root = fresh_path(spark, "new-lines")
    landing = f"{root}/landing"
    for number, (hour, lines) in enumerate(DELIVERIES):
        land(spark, landing, number, [(f"f{number}.csv", place, START + dt.timedelta(hours=hour), text) for place, text in enumerate(lines)])
        if restart and number == 3:
            stream_new_lines(landed_deliveries(spark, landing, together), root).awaitTermination()
    stream_new_lines(landed_deliveries(spark, landing, together), root).awaitTermination()
    got = read_new_lines(spark, root)
    assert sorted((r.file_name, r.byte_offset, r.arrived_at) for r in got.collect()) == expected()
    bad = spark.read.parquet(f"{root}/quarantine")
    assert sorted((r.file_name, r.line) for r in bad.collect()) == [("f0.csv", "no order line"), ("f6.csv", "1,2")]
    # Only lines kept within the last twelve hours are remembered.
    newest = max(fs.list_folders(spark, f"{root}/seen"), key=lambda name: int(name.partition("=")[2]))
    assert spark.read.parquet(f"{root}/seen/{newest}").count() == 2
