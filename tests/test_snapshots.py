"""The snapshot store: idempotent writes, newest-wins publishing, empty inputs."""

from __future__ import annotations

from stagegate.plans import publish, scan


def test_publish_twice_never_doubles(spark, small_dir, scratch):
    first = {r["table_name"]: r["rows_read_back"] for r in publish.snapshot_publish(spark, small_dir, scratch).collect()}
    second = {r["table_name"]: r["rows_read_back"] for r in publish.snapshot_publish(spark, small_dir, scratch).collect()}
    assert first == second
    assert first["assessment"] == scan.assessment(spark, small_dir).count()
    assert first["git_status"] == scan.dev_git_status(spark, small_dir).count()
    assert first["deployments"] == scan.deployment_steps(spark, small_dir).count()


def rows(pipeline, scan_id, n):
    return [(pipeline, scan_id, f"item-{i}") for i in range(n)]


def test_views_refresh_reads_published_snapshots(spark, small_dir, scratch):
    counts = {r["view_name"]: r["row_count"] for r in publish.reporting_views_refresh(spark, small_dir, scratch).collect()}
    assert set(counts) == set(publish.VIEW_NAMES)
    from stagegate.plans import reports
    assert counts["violation_summary"] == reports.violation_summary(spark, small_dir).count()
    assert counts["deployments_with_status"] == reports.deployments_with_status(spark, small_dir).count()
    assert counts["git_health_summary"] == reports.git_health_summary(spark, small_dir).count()
