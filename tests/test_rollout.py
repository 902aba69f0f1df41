"""Commits on their way through the stages; all rows are made up for the tests."""

from __future__ import annotations

from landing import ts
from stagegate.operators import rollout
from stagegate.operators.components import tied_groups

COMMITS = "pipeline_id string, scan_id bigint, commit_id string, path string, commit_at timestamp"
ITEMS = "scan_id bigint, path string, name_key string, item_type string"
STEPS = ("pipeline_id string, scan_id bigint, name_key string, item_type string, operation_status string, "
         "target_stage string, completed_at timestamp")


def arrivals(spark):
    day = [ts(f"2024-03-0{n}") for n in range(1, 8)]
    commits = spark.createDataFrame([
        ("p", 1, "c1", "/team/a.Report/x/y.json", day[1]), ("p", 1, "c1", "/b.Report/x", day[1]),
        ("p", 1, "c2", "/b.Report/x", day[3]), ("p", 1, "c2", "/c.Report/x", day[3]),
        ("p", 1, "c3", "/b.Reporting/x", day[3]), ("p", 1, "c3", "/b.Report", day[3]),  # beside the folder, and the folder itself
        ("p", 1, "c4", "/a.Report/x", None)], COMMITS)
    items = spark.createDataFrame([
        (1, "/team/a.Report", "a", "Report"), (1, "/b.Report", "b", "Report"), (1, "/c.Report", "c", "Report"),
        (1, "/b.Report", "", "Report"), (1, None, "d", "Report"), (2, "/b.Report", "other scan", "Report")], ITEMS)
    steps = spark.createDataFrame([("p", 1, key, kind, status, stage, at) for key, kind, status, stage, at in (
        ("a", "Report", "Succeeded", "Test", day[1]),     # at the very time of the commit
        ("a", "Report", "Succeeded", "Prod", day[4]),
        ("a", "Report", "Succeeded", "Test", day[5]),
        ("b", "Report", "Succeeded", "Prod", day[2]),     # before it reached Test: older content
        ("b", "Report", "Succeeded", "Test", day[2].replace(hour=5)),
        ("b", "Notebook", "Succeeded", "Test", day[5]),
        ("b", "Report", "Failed", "Test", day[5]),
        ("c", "Report", "Succeeded", "Test", None))], STEPS)
    return day, rollout.arrivals(rollout.changed_items(commits, items), steps)


def test_items_arrive_after_their_commit(spark):
    day, arrived = arrivals(spark)
    assert {(r.commit_id, r.name_key): (r.test_at and r.test_at.day, r.prod_at and r.prod_at.day) for r in arrived.collect()} == {
        ("c1", "a"): (2, 5), ("c1", "b"): (3, None), ("c2", "b"): (None, None), ("c2", "c"): (None, None)}
    stages = {(r.commit_id, r.stage): (r["items"], r.arrived, r.state, r.complete_at is not None)
              for r in rollout.commit_rollout(arrived).collect()}
    assert stages == {("c1", "Test"): (2, 2, "complete", True), ("c1", "Prod"): (2, 1, "partial", False),
                      ("c2", "Test"): (2, 0, "none", False), ("c2", "Prod"): (2, 0, "none", False)}


def test_waiting_items_of_a_commit_stay_together(spark):
    _, arrived = arrivals(spark)
    assert [(r.name_key, r.group_name, r.group_items, r.group_commits) for r in
            rollout.release_groups(arrived).orderBy("name_key").collect()] == [("b", "b.Report", 2, 1), ("c", "b.Report", 2, 1)]
    assert rollout.release_groups(arrived.limit(0)).count() == 0


def test_long_chains_and_lone_nodes(spark):
    chain = [(n, node) for n in range(60) for node in ((n * 37) % 61, ((n + 1) * 37) % 61)]
    members = spark.createDataFrame(chain + [(100, 200), (101, 300), (101, 301), (101, 300)], "hub int, node int")
    assert {r.node: r["first"] for r in tied_groups(members).collect()} == {
        **{n: 0 for n in range(61)}, 200: 200, 300: 300, 301: 300}
