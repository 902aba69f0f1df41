"""Jobs without a SQL statement, checked against brute-force computations."""

from __future__ import annotations

import json
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from stagegate.operators.scans import complete_scans
from stagegate.plans import dashboard, publish, scan, trend
from stagegate.plans.frames import ScanFrames
from stagegate.sources.landed import DOC_TABLES, LandedTables


def walk(value, path, out):
    """Independent recursive statement of the field-path rules."""
    kind = ("null" if value is None else "boolean" if isinstance(value, bool) else
            "number" if isinstance(value, (int, float)) else "string" if isinstance(value, str) else
            "array" if isinstance(value, list) else "object")
    out.add((path, kind))
    if kind == "object":
        for k, v in value.items():
            walk(v, k if path == "" else path + "." + k, out)
    elif kind == "array":
        for v in value:
            walk(v, path + "[]", out)


EXACT_COUNTS = """
WITH ops AS (
  SELECT pipeline_id, count(DISTINCT json_extract_string(o, '$.id')) AS n FROM (
    SELECT pipeline_id, unnest(json_extract(body, '$.value[*]')) AS o FROM read_parquet('{d}/operation_docs.parquet')
    WHERE json_valid(body)) GROUP BY ALL),
repos AS (SELECT DISTINCT pipeline_id, repo_name FROM read_parquet('{d}/scan_runs.parquet') WHERE repo_name IS NOT NULL),
commits AS (
  SELECT r.pipeline_id, count(DISTINCT json_extract_string(c, '$.commitId')) AS n FROM (
    SELECT repo_name, unnest(json_extract(body, '$.value[*]')) AS c FROM read_parquet('{d}/commit_docs.parquet')
    WHERE json_valid(body)) x JOIN repos r USING (repo_name) GROUP BY ALL),
names AS (
  SELECT pipeline_id, count(DISTINCT k) AS n FROM (
    SELECT pipeline_id, json_extract_string(s, '$.sourceAndTarget.sourceItemDisplayName') AS raw, {key} AS k FROM (
      SELECT pipeline_id, unnest(json_extract(body, '$.executionPlan.steps[*]')) AS s
      FROM read_parquet('{d}/operation_detail_docs.parquet') WHERE json_valid(body)))
  WHERE raw IS NOT NULL AND k <> '' GROUP BY ALL)
SELECT p.pipeline_id, coalesce(ops.n, 0), coalesce(commits.n, 0), coalesce(names.n, 0)
FROM (SELECT DISTINCT pipeline_id FROM read_parquet('{d}/operation_docs.parquet')) p
LEFT JOIN ops USING (pipeline_id) LEFT JOIN commits USING (pipeline_id) LEFT JOIN names USING (pipeline_id)
"""


def test_violation_changes_against_two_assessments(spark, data_root):
    data = str(data_root / "sf0.01")
    got = {(r["pipeline_id"], r["name_key"]): (r["old_severity"], r["new_severity"], r["change"])
           for r in trend.violation_changes(spark, data).collect()}
    landed = LandedTables.read(spark, data)
    runs = [r for r in complete_scans(landed.scan_runs).collect()]
    by_pipeline = defaultdict(list)
    for r in runs:
        by_pipeline[r["pipeline_id"]].append(r)
    rank = {"NONE": 0, "LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}
    expected = {}
    schema = complete_scans(landed.scan_runs).schema
    pairs = {p: sorted(rs, key=lambda r: (r["as_of"], r["scan_id"]))[-2:] for p, rs in by_pipeline.items() if len(rs) >= 2}
    chosen = [r for pair in pairs.values() for r in pair]
    a = ScanFrames(landed, spark.createDataFrame(chosen, schema)).assessment.collect()
    worst = defaultdict(dict)
    for row in a:
        k = (row["pipeline_id"], row["name_key"])
        worst[k][row["scan_id"]] = max(worst[k].get(row["scan_id"], -1), rank[row["severity"]])
    names = {v: k for k, v in rank.items()}
    for (p, key), per_scan in worst.items():
        old, new = pairs[p][0]["scan_id"], pairs[p][1]["scan_id"]
        o, n = per_scan.get(old), per_scan.get(new)
        if o == n:
            continue
        quiet_o, quiet_n = o in (None, 0), n in (None, 0)
        change = "new" if quiet_o and not quiet_n else "resolved" if quiet_n and not quiet_o else "changed"
        expected[(p, key)] = (names.get(o), names.get(n), change)
    assert got == expected


def test_conformance_against_brute_force(spark, small_dir):
    from stagegate.sinks.conform import COLUMN_WIDTHS
    got = {(r["table_name"], r["column_name"]): (r["over"], r["max_length"])
           for r in publish.snapshot_conformance(spark, small_dir).collect()}
    frames = {"git_status": scan.dev_git_status, "stage_items": scan.downstream_items,
              "deployments": scan.deployment_steps, "assessment": scan.assessment}
    expected = {}
    from stagegate.sinks.conform import SNAPSHOT_SCHEMAS
    for table, job in frames.items():
        cols = [c for c, _ in SNAPSHOT_SCHEMAS[table] if c in COLUMN_WIDTHS]
        rows = job(spark, small_dir).collect()
        for c in cols:
            lengths = [len(r[c]) for r in rows if c in r and r[c] is not None]
            over = sum(1 for n in lengths if n > COLUMN_WIDTHS[c])
            if over:
                expected[(table, c)] = (over, max(lengths))
    assert got == expected


def test_derived_model_tables_are_consistent(spark, small_dir, scratch):
    flagged = dashboard.derive_dashboard_tables(spark, small_dir, target=scratch)
    inv = spark.read.parquet(f"{scratch}/inventory.parquet")
    vio = spark.read.parquet(f"{scratch}/violations.parquet")
    assert flagged.count() == inv.count() > 0
    # Every violation names an inventory object of its triplet and workspace.
    assert vio.join(inv, [vio[c].eqNullSafe(inv[c]) for c in ("triplet_name", "workspace", "object_name")], "left_anti").count() == 0
    orphans = vio.where(F.col("violation_type") == "ORPHANED_OBJECT").join(
        inv, ["triplet_name", "workspace", "object_name"])
    assert orphans.where(F.col("exists_in_dev") | F.col("exists_in_git")).count() == 0
    assert inv.where(~(F.col("exists_in_dev") | F.col("exists_in_test") | F.col("exists_in_prod"))).count() == 0


@pytest.mark.parametrize("job", [scan.assessment, scan.deployment_steps])
def test_plans_stay_on_the_jvm(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = scan.latest_complete_scans(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_item_history_agrees_with_trend(spark, small_dir, scratch):
    history = trend.item_severity_history(spark, small_dir)
    per_scan = {r["scan_id"]: r["n"] for r in history.groupBy("scan_id").agg(F.sum("rows").alias("n")).collect()}
    counts = {r["scan_id"]: r["assessment_rows"] for r in trend.compliance_trend(spark, small_dir, history=scratch).collect()}
    assert {k: v for k, v in counts.items() if v} == per_scan
    assert history.groupBy("pipeline_id", "scan_id", "name_key").count().where("count > 1").count() == 0


def test_promotion_lead_time_brute_force(spark, data_root):
    data = str(data_root / "sf0.01")
    got = {(r["pipeline_id"], r["name_key"]): (r["promoted_to_test_at"], r["promoted_to_prod_at"])
           for r in scan.promotion_lead_time(spark, data).collect()}
    commits = [r for r in scan.last_commits(spark, data).collect()
               if r["last_commit_at"] is not None and r["name_key"] != ""]
    steps = [r for r in scan.deployment_steps(spark, data).collect()
             if r["operation_status"] == "Succeeded" and r["name_key"] and r["completed_at"] is not None]
    by_key = defaultdict(list)
    for s in steps:
        by_key[(s["pipeline_id"], s["name_key"])].append(s)
    expected = {}
    for c in commits:
        k = (c["pipeline_id"], c["name_key"])
        after = [s for s in by_key[k] if s["completed_at"] >= c["last_commit_at"]]
        first = {st: min((s["completed_at"] for s in after if s["target_stage"] == st), default=None)
                 for st in ("Test", "Prod")}
        expected[k] = (first["Test"], first["Prod"])
    assert got == expected


@pytest.mark.parametrize("job", [scan.dev_git_status, scan.downstream_items, scan.commit_items])
def test_each_body_is_parsed_once_after_the_scan_join(spark, small_dir, job):
    import contextlib
    import io
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        job(spark, small_dir).explain("formatted")
    plan = text.getvalue()
    parses = plan.count(" AS _read#")  # further readings serve only lists that hold odd elements
    tables = 2 if job is scan.commit_items else 1
    assert parses == tables, plan
