"""The seven reporting views over the scan snapshots.

Each view is a DataFrame function of the snapshot tables (assessment, Dev
status and deployment steps).  Per-pipeline counts are grouped aggregates;
the two-table health view aggregates each table on its own before joining,
so no count is ever taken across a many-to-many join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagegate.functions.names import space_trimmed_lower
from stagegate.functions.rules import count_where, drift_window, percent_rounded, severity_order, yes_no
from stagegate.functions.times import hour_boundaries


def violation_summary(assessment: DataFrame) -> DataFrame:
    """Violating items with severity order, Yes/No rule columns and a drift label."""
    drift = F.round(F.col("drift_hours").cast("decimal(38,6)"), 1).cast("double")
    return assessment.where(F.col("is_violation")).select(
        "pipeline_id", "item_id", "item_display_name", "item_type", "git_sync_state", "severity",
        severity_order(F.col("severity")).alias("severity_order"),
        yes_no(F.col("v1_uncommitted_in_dev")).alias("uncommitted_in_dev"),
        yes_no(F.col("v2_promoted_while_dirty")).alias("promoted_while_dirty"),
        yes_no(F.col("v3_modified_after_commit")).alias("modified_after_commit"),
        yes_no(F.col("v4_direct_edit_test")).alias("direct_edit_in_test"),
        yes_no(F.col("v4_direct_edit_prod")).alias("direct_edit_in_prod"),
        drift.alias("drift_hours"),
        drift_window(drift).alias("drift_window"),
        "last_commit_at", "last_promoted_at", "promoted_to_stage", "promoted_by", "scan_timestamp",
    )


def direct_edits(assessment: DataFrame) -> DataFrame:
    """One row per Test or Prod stage in which an item has no recorded promotion.

    A single pass over the assessment emits up to two stage rows per item
    (``inline`` over a two-element array) and keeps the flagged ones.
    """
    def stage_row(stage: str, flag: str, sev: str, by: str, at: str, deployed: str) -> Column:
        return F.struct(F.col(flag).alias("flagged"), F.lit(stage).alias("affected_stage"),
                        F.lit(sev).alias("severity"), F.col(by).alias("edited_by"),
                        F.col(at).alias("edited_at"), F.col(deployed).alias("last_deployed"))
    rows = assessment.select(
        "pipeline_id", "item_display_name", "item_type", "scan_timestamp",
        F.inline(F.array(
            stage_row("Test", "v4_direct_edit_test", "MEDIUM", "v4_test_modified_by",
                      "v4_test_modified_at", "v4_last_deployed_test"),
            stage_row("Prod", "v4_direct_edit_prod", "CRITICAL", "v4_prod_modified_by",
                      "v4_prod_modified_at", "v4_last_deployed_prod"))))
    hours = hour_boundaries(F.col("last_deployed"), F.col("edited_at"))
    context = (F.when(F.col("last_deployed").isNull(),
                      F.concat(F.lit("Never deployed — item may have been created directly in "),
                               F.col("affected_stage")))
               .otherwise(F.concat_ws("", F.lit("Modified "), hours.cast("string"),
                                      F.lit(" hour(s) after last deployment"))))
    return rows.where(F.col("flagged")).select(
        "pipeline_id", "item_display_name", "item_type", "affected_stage", "severity", "edited_by",
        "edited_at", "last_deployed", context.alias("context"), "scan_timestamp")


def pending_promotions(assessment: DataFrame, now: Column | None = None) -> DataFrame:
    """Committed, non-violating items whose newest commit is not yet promoted.

    ``now`` defaults to the scan time of each row, which keeps the view
    reproducible for a given snapshot.
    """
    now = F.col("scan_timestamp") if now is None else now
    hours = hour_boundaries(F.col("last_commit_at"), now)
    waiting = (F.when(F.col("last_promoted_at").isNull(), F.lit("Never promoted"))
               .otherwise(F.concat_ws("", hours.cast("string"), F.lit(" hour(s) since commit"))))
    return assessment.where(F.col("pending_promotion") & ~F.col("is_violation")).select(
        "pipeline_id", "item_display_name", "item_type", "last_commit_by", "last_commit_at",
        "last_commit_msg", "last_promoted_at", "promoted_to_stage", waiting.alias("waiting_since"),
        hours.alias("hours_since_commit"), "scan_timestamp")


def git_health_summary(scans: DataFrame, git_status: DataFrame, assessment: DataFrame) -> DataFrame:
    """One row per scanned pipeline: tracked items, sync rate and violation counts.

    With no Dev status rows the tracked count is 0 and the other Dev figures
    are NULL; assessment counts are 0 when there is nothing to count.
    """
    g = git_status.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("g_rows"),
        count_where(F.col("is_uncommitted")).alias("g_uncommitted"),
        count_where(~F.col("is_uncommitted")).alias("g_committed"),
        F.max("scan_timestamp").alias("g_last"))
    sev = F.col("severity")
    a = assessment.groupBy("scan_id").agg(
        count_where(F.col("is_violation") & (sev == F.lit("CRITICAL"))).alias("critical"),
        count_where(F.col("is_violation") & (sev == F.lit("HIGH"))).alias("high"),
        count_where(F.col("is_violation")).alias("violations"),
        count_where(F.col("v4_direct_edit_prod")).alias("prod_direct_edits"),
        count_where(F.col("pending_promotion") & ~F.col("is_violation")).alias("pending"))
    j = scans.select("pipeline_id", "scan_id").join(g, "scan_id", "left").join(a, "scan_id", "left")
    has_rows = F.coalesce(F.col("g_rows"), F.lit(0)) > 0

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return j.select(
        "pipeline_id",
        F.coalesce(F.col("g_rows"), F.lit(0)).cast("bigint").alias("items_tracked"),
        F.when(has_rows, F.col("g_uncommitted")).alias("uncommitted"),
        F.when(has_rows, F.col("g_committed")).alias("committed"),
        F.when(has_rows, percent_rounded(F.col("g_committed"), F.col("g_rows"))).alias("sync_rate"),
        zero("critical"), zero("high"), zero("violations"), zero("prod_direct_edits"), zero("pending"),
        F.when(has_rows, F.col("g_last")).alias("last_scan_at"),
    )


def violations_by_person(assessment: DataFrame) -> DataFrame:
    """Violations per responsible person, in three stacked branches.

    Dev edits group violating rows with v1, v2 or v3 by the last modifier;
    Test and Prod edits group direct edits by the stage's modifier.  Each
    assessment row emits up to one row per branch it belongs to, and one
    grouped aggregate over (pipeline, branch, person) counts all three
    branches in a single pass; branches never merge because the branch is
    part of the key.  A NULL person shows as 'Unknown' after grouping.
    """
    def branch(name: str, flagged: Column, person: str, at: str) -> Column:
        return F.struct(F.lit(name).alias("branch"), flagged.alias("flagged"),
                        F.col(person).alias("person"), F.col(at).alias("at"))
    dev_flag = F.col("is_violation") & (F.col("v1_uncommitted_in_dev") | F.col("v2_promoted_while_dirty")
                                        | F.col("v3_modified_after_commit"))
    rows = assessment.select(
        "pipeline_id", "severity", "scan_timestamp", "v1_uncommitted_in_dev", "v2_promoted_while_dirty",
        F.inline(F.array(
            branch("Dev", dev_flag, "last_modified_by", "last_modified_at"),
            branch("Test", F.col("v4_direct_edit_test"), "v4_test_modified_by", "v4_test_modified_at"),
            branch("Prod", F.col("v4_direct_edit_prod"), "v4_prod_modified_by", "v4_prod_modified_at"))),
    ).where(F.col("flagged"))
    b, sev = F.col("branch"), F.col("severity")
    dev = b == F.lit("Dev")
    counts = rows.groupBy("pipeline_id", "branch", "person").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(dev & F.col("v2_promoted_while_dirty")).alias("promoted_while_dirty"),
        count_where(dev & F.col("v1_uncommitted_in_dev")).alias("uncommitted"),
        count_where(b == F.lit("Test")).alias("test_edits"),
        count_where(b == F.lit("Prod")).alias("prod_edits"),
        count_where((dev & (sev == F.lit("CRITICAL"))) | (b == F.lit("Prod"))).alias("critical"),
        count_where((dev & (sev == F.lit("HIGH"))) | (b == F.lit("Test"))).alias("high"),
        F.max("at").alias("most_recent"),
        F.max("scan_timestamp").alias("last_scan_at"))
    cols = ["total", "promoted_while_dirty", "uncommitted", "test_edits", "prod_edits", "critical", "high"]
    return counts.select(
        "pipeline_id", "branch", F.coalesce(F.col("person"), F.lit("Unknown")).alias("person"),
        *[F.col(c).cast("bigint").alias(c) for c in cols], "most_recent", "last_scan_at")


def deployments_with_status(deployments: DataFrame, assessment: DataFrame) -> DataFrame:
    """Every deployment step with the current severity and sync state of its item.

    Names match on lower(trim(name)) with spaces trimmed only.  Rows with a
    NULL name never match; their operation id stands in for the name, so that
    they spread over the join's partitions.
    """
    cols = ["pipeline_id", "operation_id", "item_display_name", "item_type", "source_stage",
            "target_stage", "operation_status", "item_deploy_status", "triggered_by", "completed_at"]
    name = space_trimmed_lower(F.col("item_display_name"))
    steps = deployments.select(*cols, "scan_id", F.col("item_display_name").isNotNull().alias("is_named"),
                               F.coalesce(name, "operation_id").alias("match_name"))
    current = assessment.select(
        "scan_id", name.alias("match_name"), name.isNotNull().alias("is_named"),
        F.col("severity").alias("current_severity"), F.col("git_sync_state").alias("current_sync_state"),
        F.col("v2_promoted_while_dirty").alias("matched_v2")).where("is_named")
    return steps.join(current, ["scan_id", "is_named", "match_name"], "left").select(
        *cols, "current_severity", "current_sync_state",
        yes_no(F.coalesce(F.col("matched_v2"), F.lit(False))).alias("promoted_while_dirty"))


def item_type_breakdown(assessment: DataFrame) -> DataFrame:
    """Violating items per item type and severity."""
    sev = F.col("severity")
    return (assessment.where(F.col("is_violation")).groupBy("pipeline_id", "item_type")
            .agg(F.count(F.lit(1)).alias("total"),
                 count_where(sev == F.lit("CRITICAL")).alias("critical"),
                 count_where(sev == F.lit("HIGH")).alias("high"),
                 count_where(sev == F.lit("MEDIUM")).alias("medium"),
                 count_where(sev == F.lit("LOW")).alias("low"),
                 F.max("scan_timestamp").alias("last_scan_at"))
            .select("pipeline_id", "item_type", F.col("total").cast("bigint"), "critical", "high",
                    "medium", "low", "last_scan_at"))
