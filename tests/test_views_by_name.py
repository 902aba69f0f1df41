"""The reporting views installed under their names, and what is read from them."""

from collections import defaultdict

from stagegate.plans import publish

SUMMARY = "pipeline_id string, scan_id bigint, violations bigint"


def test_scorecard_equals_counting_over_the_views(spark, small_dir, scratch):
    card = {r["pipeline_id"]: r.asDict() for r in publish.release_scorecard(spark, small_dir, scratch).collect()}
    views = {name: defaultdict(list) for name in publish.VIEW_NAMES}
    for name in publish.VIEW_NAMES:
        for row in spark.sql(f"SELECT * FROM {name}").collect():
            views[name][row["pipeline_id"]].append(row)
    assert set(card) == set(views["git_health_summary"]) and len(card) >= 5
    for pipeline, got in card.items():
        health, = views["git_health_summary"][pipeline]
        types = defaultdict(int)
        for row in views["item_type_breakdown"][pipeline]:
            if row["item_type"] is not None:
                types[row["item_type"]] += row["total"]
        want = {c: health[c] for c in ("pipeline_id", "sync_rate", "violations", "critical", "prod_direct_edits", "pending")}
        want |= {
            "oldest_wait_hours": max((r["hours_since_commit"] for r in views["pending_promotions"][pipeline]), default=None),
            "worst_item_type": min(types, key=lambda t: (-types[t], t), default=None),
            "dirty_items": sum(r["promoted_while_dirty"] == "Yes" for r in views["violation_summary"][pipeline]),
            "direct_edits": len(views["direct_edits"][pipeline]),
            "failed_operations": len({r["operation_id"] for r in views["deployments_with_status"][pipeline]
                                      if r["operation_status"] == "Failed"}),
            "unattributed": sum(r["total"] for r in views["violations_by_person"][pipeline] if r["person"] == "Unknown")}
        assert got == want
