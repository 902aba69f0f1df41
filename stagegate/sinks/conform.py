"""The four persisted snapshot tables: fixed column lists, types and string widths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Persisted column lists and types of the snapshot tables.
SNAPSHOT_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "git_status": [
        ("item_id", "string"), ("item_display_name", "string"), ("item_type", "string"),
        ("git_sync_state", "string"), ("is_uncommitted", "boolean"), ("last_modified_by", "string"),
        ("last_modified_at", "timestamp"), ("workspace_version", "string"), ("remote_version", "string"),
        ("workspace_id", "string"), ("scan_timestamp", "timestamp")],
    "stage_items": [
        ("workspace_id", "string"), ("stage", "string"), ("item_id", "string"),
        ("item_display_name", "string"), ("item_type", "string"), ("item_modified_at", "timestamp"),
        ("item_modified_by", "string"), ("scan_timestamp", "timestamp")],
    "deployments": [
        ("operation_id", "string"), ("item_display_name", "string"), ("item_type", "string"),
        ("source_stage", "string"), ("target_stage", "string"), ("operation_status", "string"),
        ("triggered_by", "string"), ("created_at", "timestamp"), ("completed_at", "timestamp"),
        ("item_deploy_status", "string"), ("pre_deployment_state", "string")],
    "assessment": [
        ("item_id", "string"), ("item_display_name", "string"), ("item_type", "string"),
        ("git_sync_state", "string"), ("severity", "string"), ("is_violation", "boolean"),
        ("pending_promotion", "boolean"), ("v1_uncommitted_in_dev", "boolean"),
        ("v2_promoted_while_dirty", "boolean"), ("v3_modified_after_commit", "boolean"),
        ("v4_direct_edit_test", "boolean"), ("v4_direct_edit_prod", "boolean"),
        ("last_modified_by", "string"), ("last_modified_at", "timestamp"), ("last_commit_at", "timestamp"),
        ("last_commit_by", "string"), ("last_commit_msg", "string"), ("drift_hours", "double"),
        ("last_promoted_at", "timestamp"), ("promoted_to_stage", "string"), ("promoted_from_stage", "string"),
        ("promoted_by", "string"), ("operation_id", "string"), ("v4_test_modified_at", "timestamp"),
        ("v4_test_modified_by", "string"), ("v4_last_deployed_test", "timestamp"),
        ("v4_prod_modified_at", "timestamp"), ("v4_prod_modified_by", "string"),
        ("v4_last_deployed_prod", "timestamp"), ("scan_timestamp", "timestamp")],
}

# Persisted string widths in characters, by column name.
COLUMN_WIDTHS: dict[str, int] = {
    "item_id": 128, "workspace_id": 128, "operation_id": 128, "workspace_version": 128, "remote_version": 128,
    "item_display_name": 256, "triggered_by": 256, "promoted_by": 256, "last_commit_by": 256,
    "last_modified_by": 256, "item_modified_by": 256, "v4_test_modified_by": 256, "v4_prod_modified_by": 256,
    "item_type": 64, "git_sync_state": 64, "pre_deployment_state": 64,
    "stage": 32, "source_stage": 32, "target_stage": 32, "promoted_to_stage": 32, "promoted_from_stage": 32,
    "operation_status": 32, "item_deploy_status": 32,
    "severity": 16,
    "last_commit_msg": 512,
}

OVERFLOW_DDL = "table_name string, column_name string, width int, over bigint, max_length int"

# Columns every stored snapshot row also keeps: which pipeline and scan it belongs to.
KEY_COLUMNS = ("pipeline_id", "scan_id")


def _value(df: DataFrame, name: str, dtype: str) -> Column:
    if name in df.columns:
        return F.col(name).cast(dtype).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def conform_snapshot(df: DataFrame, table: str) -> DataFrame:
    """Project onto the table's persisted columns and types (missing ones are NULL).

    Working columns such as the name key are dropped; the pipeline and scan
    ids are kept as the storage keys.
    """
    cols = [_value(df, n, t) for n, t in SNAPSHOT_SCHEMAS[table]]
    return df.select(*[F.col(k) for k in KEY_COLUMNS], *cols)


def widths_of(table: str) -> dict[str, int]:
    return {n: COLUMN_WIDTHS[n] for n, _ in SNAPSHOT_SCHEMAS[table] if n in COLUMN_WIDTHS}


def overflow(df: DataFrame) -> Column:
    """True for rows where some string is longer than its persisted width."""
    checks = [F.coalesce(F.length(F.col(c)) > F.lit(w), F.lit(False))
              for c, w in COLUMN_WIDTHS.items() if c in df.columns]
    return reduce(lambda a, b: a | b, checks, F.lit(False))


def split_overflow(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that fit, rows with an over-wide value) of a conformed snapshot."""
    flagged = df.withColumn("_overflow", overflow(df))
    return (flagged.where(~F.col("_overflow")).drop("_overflow"),
            flagged.where(F.col("_overflow")).drop("_overflow"))


def width_measures(table: str) -> list[Column]:
    """Per column of limited width: how many values exceed it, and the greatest length."""
    measures = []
    for c, w in widths_of(table).items():
        length = F.length(F.col(c))
        measures += [F.count_if(length > F.lit(w)).alias(f"{c}__over"), F.max(length).alias(f"{c}__max")]
    return measures


def over_wide_columns(table: str, measured: dict[str, int]) -> list[tuple[str, str, int, int, int]]:
    """The rows of ``overflow_report`` for one table, from its ``width_measures`` taken while it was written."""
    return [(table, c, w, measured[f"{c}__over"], measured[f"{c}__max"])
            for c, w in widths_of(table).items() if measured.get(f"{c}__over")]


def overflow_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column) whose non-NULL values exceed the width.

    Each table is scanned once: the per-column counts and maxima are one
    global aggregate, then unpivoted.
    """
    frames = []
    for table, df in tables.items():
        widths = widths_of(table)
        per = df.agg(*width_measures(table))
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(w).alias("width"),
                                  F.col(f"{c}__over").cast("bigint").alias("over"),
                                  F.col(f"{c}__max").cast("int").alias("max_length"))
                         for c, w in widths.items()])
        frames.append(per.select(F.lit(table).alias("table_name"), F.inline(rows)))
    report = reduce(DataFrame.unionByName, frames)
    return report.where(F.col("over") > 0).select("table_name", "column_name", "width", "over", "max_length")
