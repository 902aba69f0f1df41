"""Structured Streaming jobs: arrival order, restarts and replays."""

from __future__ import annotations

from pyspark.sql import functions as F

from landing import body
from stagegate.operators.scans import latest_complete_scans
from stagegate.sources.landed import DOC_TABLES, LandedTables
from stagegate.streaming import arrival


def test_refresh_counts_match_assessment(spark, small_dir):
    from stagegate.plans import scan
    state = {r["pipeline_id"]: r for r in arrival.scan_on_arrival(spark, small_dir).collect()}
    counts = (scan.assessment(spark, small_dir).groupBy("pipeline_id")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_violation").alias("v")).collect())
    assert {r["pipeline_id"]: (r["n"], r["v"]) for r in counts} == {
        p: (r["assessment_rows"], r["violations"]) for p, r in state.items()}


def detail(op_id, names, status="Succeeded"):
    return body({"id": op_id, "status": status, "executionPlan": {"steps": [
        {"status": "Succeeded", "preDeploymentDiffState": "New",
         "sourceAndTarget": {"sourceItemId": f"id-{n}", "sourceItemDisplayName": n, "itemType": "SynapseNotebook"}}
        for n in names]}})
