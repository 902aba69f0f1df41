"""Database export: declared widths, and refusal of over-wide values before any write."""

from __future__ import annotations

import pytest

from stagegate.sinks.jdbc import SnapshotTooWide, column_types, write_snapshot_jdbc


def test_declared_column_types():
    ddl = column_types("deployments")
    assert "operation_id VARCHAR(128)" in ddl and "source_stage VARCHAR(32)" in ddl
    assert "created_at TIMESTAMP" in ddl and ddl.startswith("pipeline_id VARCHAR(128), scan_id BIGINT")


def test_overwide_value_fails_the_load_before_connecting(spark):
    df = spark.createDataFrame([("p", 1, "x" * 300)], "pipeline_id string, scan_id bigint, item_display_name string")
    # The URL names no reachable database: the width check must fail first.
    with pytest.raises(SnapshotTooWide):
        write_snapshot_jdbc(df, "jdbc:none:nowhere", "git_status")
