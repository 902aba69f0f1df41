"""Violation slicers and violation age against plain Python over the sample tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stagegate.functions.rules import severity_rank
from stagegate.plans import dashboard, trend
from stagegate.plans.frames import ScanFrames
from stagegate.sources.model import read_model_tables


@pytest.mark.parametrize("selected", [{}, {"violation_type": ["UNSYNCED"], "workspace": ["Dev", "Test"]},
                                      {"object_type": ["Report"], "workspace": ["Dev"]}, {"workspace": ["nowhere"]}])
def test_violation_slicers(spark, small_dir, selected):
    inventory, violations = read_model_tables(spark, small_dir)
    objects, records = inventory.count(), violations.collect()

    def card(level, triplet):
        rows = [r for r in records if level == "all" or r["triplet_name"] == triplet]
        own = [r for r in rows if all(r[c] in v for c, v in selected.items())]
        orphans = [r for r in rows if r["violation_type"] == "ORPHANED_OBJECT" and r["workspace"] in ("Test", "Prod")
                   and all(r[c] in v for c, v in selected.items() if c not in ("violation_type", "workspace"))]
        types = Counter(r["violation_type"] for r in own)
        top = min(types, key=lambda t: (-types[t], t)) if types else None
        return (level, triplet, len(own) or None, len(orphans) or None, top, objects,
                pytest.approx((objects - len(own)) / objects * 100))

    names = {r["triplet_name"] for r in records if all(r[c] in v for c, v in selected.items())}
    want = {n: card("triplet", n) for n in names} | {None: card("all", None)}
    got = dashboard.violations_under_slicers(spark, small_dir, selected).select(
        "level", "triplet_name", "total_violations", "critical_orphans", "top_violation_type", "total_objects",
        "compliance_rate").collect()
    assert {r["triplet_name"]: tuple(r) for r in got} == want and len(got) == len(want)


def test_violation_age(spark, small_dir):
    frames = ScanFrames.every_complete(spark, small_dir)
    scans, bad = defaultdict(list), defaultdict(dict)
    for r in frames.scans.collect():
        scans[r["pipeline_id"]].append((r["as_of"], r["scan_id"]))
    rows = frames.assessment.where("is_violation").groupBy("pipeline_id", "scan_id", "name_key").agg(
        F.max(severity_rank(F.col("severity"))).alias("r"))
    for r in rows.collect():
        bad[r["pipeline_id"], r["name_key"]][r["scan_id"]] = r["r"]
    want = {}
    for (pipeline, item), seen in bad.items():
        run = []
        for as_of, scan_id in sorted(scans[pipeline], reverse=True):
            if scan_id not in seen:
                break
            run.append(as_of)
        if run:
            want[pipeline, item] = (run[-1], len(run))
    got = trend.violation_age(spark, small_dir).collect()
    assert {(r["pipeline_id"], r["name_key"]): (r["violating_since"], r["scans_in_run"]) for r in got} == want
    assert len(got) == len(want) > 0 and all(r["severity"] in ("CRITICAL", "HIGH", "MEDIUM", "LOW") for r in got)


def test_inventory_page_without_selection(spark, small_dir):
    whole = dashboard.inventory_under_slicers(spark, small_dir, {}).where("level = 'all'").first()
    assert whole["objects"] == spark.read.parquet(f"{small_dir}/inventory.parquet").count()
    assert whole["violations"] == spark.read.parquet(f"{small_dir}/violations.parquet").count()
    none = dashboard.inventory_under_slicers(spark, small_dir, {"workspace": ["nowhere"]}).collect()
    assert len(none) == 1 and none[0]["objects"] is None and none[0]["violations"] is None
