"""Generator properties and the streaming jobs' exactly-once behaviour."""

from __future__ import annotations

import os
import time
from flatstar.session import fresh_path, local_path
from flatstar.streaming import ingest

SCALE = 0.002


def _land(folder, name, lines, stamp):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


GOOD = "{k},{n},17,21,22,1993-04-25,1-URGENT,0,12,1444836,15222522,6,1358145,72241,2,1993-07-05,AIR,"


def test_ingest_restart_adds_only_new_files(spark):
    root = fresh_path(spark, "ingest-test")
    landing = local_path(f"{root}/landing")
    os.makedirs(landing)
    now = time.time() - 100
    _land(landing, "lo.0002", [GOOD.format(k=2, n=1), "junk", GOOD.format(k=2, n=2)], now)
    _land(landing, "lo.0001", [GOOD.format(k=1, n=1)], now + 1)
    args = (f"{root}/loaded", f"{root}/quarantine", f"{root}/checkpoint")
    ingest.ingest(spark, landing, *args, max_files_per_trigger=1).awaitTermination()
    first = ingest.read_ingested(spark, f"{root}/loaded").count()
    _land(landing, "lo.0002.retry", [GOOD.format(k=2, n=1)], now + 2)
    ingest.ingest(spark, landing, *args, max_files_per_trigger=1).awaitTermination()
    loaded = ingest.read_ingested(spark, f"{root}/loaded")
    got = sorted((r.file_name, r.line_no, r.lo_orderkey) for r in loaded.collect())
    assert first == 3
    assert got == [("lo.0001", 1, 1), ("lo.0002", 1, 2), ("lo.0002", 3, 2), ("lo.0002.retry", 1, 2)]
    bad = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(r.file_name, r.line_no, r.line) for r in bad] == [("lo.0002", 2, "junk")]
