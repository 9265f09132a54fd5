"""Carrier files loaded from their landing folder.  All loads in these files are made up for the test."""

from __future__ import annotations

import os

from trailhead.plans.carriers import read_loaded_rows, read_quarantine
from trailhead.session import job_folder
from trailhead.streaming import carrier_inbox

HEADER = "load,trailer,origin,destination,pickup,next"


def _land(inbox: str, name: str, landed_at: str, lines: list[str]) -> None:
    folder = f"{inbox}/file_name={name.replace('/', '%2F')}/landed_at={landed_at.replace(':', '%3A')}"
    os.makedirs(folder)
    with open(f"{folder}/data.txt", "w") as file:
        file.write("\n".join(lines) + "\n")


def test_backlog_then_new_files(spark):
    folder = job_folder(spark, "inbox-test")
    inbox, target, checkpoint = f"{folder}/inbox", f"{folder}/feeds", f"{folder}/checkpoint"
    banner = ["Daily loads", "", HEADER]
    _land(inbox, "in/carrier_d/D_20261201.csv", "2026-12-02 05:00:00",
          [*banner, "L1,T1,AAA1,BBB2,2026-12-01 08:00:00,", "L2,T2,AAA1", "L1,T1,AAA1,BBB2,2026-12-01 08:00:00,"])
    _land(inbox, "in/carrier_x/X_20261201.csv", "2026-12-02 06:00:00", [HEADER, "L9,T9,AAA1,BBB2,2026-12-01,"])
    for _ in range(2):
        carrier_inbox.load_backlog(spark, inbox, target)
    _land(inbox, "in/carrier_d/D_20261201.csv", "2026-12-03 05:00:00", [*banner, "L3,T3,AAA1,BBB2,2026-12-01 08:00:00,"])
    _land(inbox, "in/carrier_b/B_20261202.csv", "2026-12-03 06:00:00", [HEADER, "L4,T4,AAA1,BBB2,2026-12-02,N"])
    for _ in range(2):
        carrier_inbox.start_inbox_stream(spark, inbox, target, checkpoint).awaitTermination()
    _land(inbox, "in/carrier_b/B_20261203.csv", "2026-12-04 06:00:00", [HEADER])
    carrier_inbox.start_inbox_stream(spark, inbox, target, checkpoint).awaitTermination()

    landings = carrier_inbox.read_landings(spark, target).collect()
    assert sorted((r["file_name"][-14:], r["landed_at"].day, *r[3:]) for r in landings) == [
        ("B_20261202.csv", 3, "LOADED", 1, 1, 0), ("B_20261203.csv", 4, "LOADED", 0, 0, 0),
        ("D_20261201.csv", 2, "LOADED", 3, 2, 1), ("D_20261201.csv", 3, "SKIPPED", 1, 0, 0),
        ("X_20261201.csv", 2, "QUARANTINED", 1, 0, 1)]
    assert sorted(r["load_id"] for r in read_loaded_rows(spark, target).collect()) == ["L1", "L4"]
    assert sorted(r["reject_reason"] for r in read_quarantine(spark, target).collect()) == ["bad_field_count", "unknown_carrier"]


def test_lines_keep_the_order_of_a_file_read_in_parts(spark):
    inbox = f"{job_folder(spark, 'inbox-order')}/inbox"
    _land(inbox, "in/carrier_b/B.csv", "2026-12-02 05:00:00", [f"line {n}" for n in range(1, 3001)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        files = spark.read.schema("value string, file_name string, landed_at string").option("lineSep", "\n").text(inbox)
        assert files.rdd.getNumPartitions() > 1
        rows = carrier_inbox.numbered_lines(carrier_inbox.with_place(files)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 3000 and all(r["line"] == f"line {r['line_no']}" for r in rows)
