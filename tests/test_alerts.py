"""Alerts however the stream of manifests is split or repeated."""

from __future__ import annotations

from landing import ts
from stagegate.sources.landed import SCAN_RUNS_DDL, LandedTables
from stagegate.streaming import alerts


def test_only_scans_newer_than_what_arrived_before(spark):
    def run(scan_id, as_of, landed, complete=True):  # made-up manifests of one pipeline
        return (scan_id, "p", "t", "d", "t", "p", "r", ts(f"2024-03-0{as_of}"), ts(f"2024-03-0{landed}"), complete)

    manifests = spark.createDataFrame([run(5, 5, 5), run(2, 2, 6), run(6, 5, 7), run(7, 8, 8, False), run(8, 9, 9)], SCAN_RUNS_DDL)
    examined = spark.createDataFrame([("p", 1, ts("2024-03-01"), "r1")], alerts.EXAMINED_DDL)
    assert sorted((r.scan_id, r.previous_scan_id) for r in alerts.scans_to_examine(manifests, examined).collect()) == [
        (5, 1), (6, 5), (8, 6)]
    assert {r.scan_id: r.previous_scan_id for r in alerts.scans_to_examine(manifests, examined.limit(0)).collect()}[5] is None


def test_split_and_repeated_batches_alert_once(spark, small_dir, scratch):
    runs = LandedTables.read(spark, small_dir).scan_runs.orderBy("landed_at", "scan_id").collect()
    middle = len(runs) // 2
    outbox = alerts.AlertOutbox(spark, f"{scratch}/alerts")
    handle = alerts.make_batch_handler(small_dir, outbox)
    for number, part in enumerate((runs[:middle], runs[:middle], runs[middle:])):
        handle(spark.createDataFrame(part, SCAN_RUNS_DDL), number)
    found = sorted((r.scan_id, r.name_key) for r in outbox.alerts().collect())
    whole = sorted((r.scan_id, r.name_key) for r in alerts.critical_alerts(spark, small_dir).collect())
    assert found and found == whole
