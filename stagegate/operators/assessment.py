"""The release-rule assessment of every tracked or unverified item.

Rules, evaluated per scan:

* v1 uncommitted in Dev -- the Dev status says the item has only a
  workspace-side change;
* v2 promoted while dirty -- v1 and the item has a successful promotion in
  the lookback window;
* v3 modified after commit -- modification time later than the last commit
  (the landed responses carry no modification time, so it never fires);
* v4 direct edit in Test / Prod -- the item is listed in that stage with no
  successful promotion of its name into it.

A Prod v4 is CRITICAL; otherwise the score v1 + 2*v2 + v3 + 2*v4_test maps to
HIGH, MEDIUM, LOW or NONE.  Committed items whose newest commit is later than
their newest promotion are *pending promotion* (informational).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagegate.functions.rules import severity
from stagegate.functions.times import hours_between



def _null_ts() -> Column:
    return F.lit(None).cast("timestamp")


def _null_str() -> Column:
    return F.lit(None).cast("string")


def _first_and_last_unverified(unverified: DataFrame, lookback_days: int) -> DataFrame:
    """Per name key: stage flags, the first listing (name, type) and the last note."""
    order = F.struct("stage_rank", "page", "position", "landed_at")
    note = F.concat(F.lit(f"No successful promotion within {lookback_days} days into "), F.col("stage"))
    return (unverified.groupBy("scan_id", "name_key")
            .agg(F.bool_or(F.col("stage") == F.lit("Test")).alias("v4_direct_edit_test"),
                 F.bool_or(F.col("stage") == F.lit("Prod")).alias("v4_direct_edit_prod"),
                 F.min_by(F.struct(F.col("pipeline_id").alias("u_pipeline_id"),
                                   F.col("item_display_name").alias("u_display_name"),
                                   F.col("item_type").alias("u_item_type"),
                                   F.col("scan_timestamp").alias("u_scan_timestamp")), order).alias("u"),
                 F.max_by(note, order).alias("v4_note")))


def assess(git_status: DataFrame, unverified: DataFrame, promotion: DataFrame, commits: DataFrame,
           lookback_days: int = 30) -> DataFrame:
    """Assess every Dev status row, plus one row per unverified name key missing from Dev.

    Dev rows take the latest promotion and commit of their name key; a key
    found only among unverified items becomes one row with state 'Unknown',
    no item id, the name and type of its first listing (Test before Prod,
    then page and list order) and no promotion or commit details.

    All four inputs are keyed by (scan_id, name_key) and joined on that key,
    so the aggregated sides arrive already partitioned for the joins.  The
    outer join comes last, as its result would have to be shuffled again.
    """
    dev = git_status.withColumn("in_dev", F.lit(True))
    flags = _first_and_last_unverified(unverified, lookback_days)
    prom = promotion.drop("pipeline_id")
    comm = commits.drop("pipeline_id")
    known = dev.join(prom, ["scan_id", "name_key"], "left").join(comm, ["scan_id", "name_key"], "left")
    enriched = known.join(flags, ["scan_id", "name_key"], "full_outer")

    in_dev = F.coalesce(F.col("in_dev"), F.lit(False))

    v1 = in_dev & F.coalesce(F.col("is_uncommitted"), F.lit(False))
    last_promoted_at = F.col("last_promoted_at")
    last_commit_at = F.col("last_commit_at")
    last_modified_at = _null_ts()
    v2 = v1 & last_promoted_at.isNotNull()
    v3 = F.coalesce(last_modified_at > last_commit_at, F.lit(False))
    v4t = F.coalesce(F.col("v4_direct_edit_test"), F.lit(False))
    v4p = F.coalesce(F.col("v4_direct_edit_prod"), F.lit(False))
    state = F.when(in_dev, F.col("git_sync_state")).otherwise(F.lit("Unknown"))
    pending = ((state == F.lit("Committed")) & last_commit_at.isNotNull()
               & (last_promoted_at.isNull() | (last_promoted_at < last_commit_at)))
    pending = F.coalesce(pending, F.lit(False))

    out = enriched.select(
        F.coalesce(F.col("pipeline_id"), F.col("u.u_pipeline_id")).alias("pipeline_id"),
        "scan_id",
        "item_id",
        F.when(in_dev, F.col("item_display_name")).otherwise(F.col("u.u_display_name"))
        .alias("item_display_name"),
        F.when(in_dev, F.col("item_type")).otherwise(F.col("u.u_item_type")).alias("item_type"),
        "name_key",
        state.alias("git_sync_state"),
        v1.alias("v1_uncommitted_in_dev"),
        v2.alias("v2_promoted_while_dirty"),
        v3.alias("v3_modified_after_commit"),
        v4t.alias("v4_direct_edit_test"),
        v4p.alias("v4_direct_edit_prod"),
        pending.alias("pending_promotion"),
        (v1 | v2 | v3 | v4t | v4p).alias("is_violation"),
        severity(v1, v2, v3, v4t, v4p).alias("severity"),
        _null_str().alias("last_modified_by"),
        last_modified_at.alias("last_modified_at"),
        last_promoted_at.alias("last_promoted_at"),
        "promoted_to_stage",
        "promoted_from_stage",
        "promoted_by",
        "operation_id",
        last_commit_at.alias("last_commit_at"),
        "last_commit_by",
        "last_commit_msg",
        "last_commit_id",
        F.when(last_modified_at > last_commit_at, hours_between(last_commit_at, last_modified_at))
        .alias("drift_hours"),
        _null_ts().alias("v4_test_modified_at"),
        _null_str().alias("v4_test_modified_by"),
        _null_ts().alias("v4_last_deployed_test"),
        _null_ts().alias("v4_prod_modified_at"),
        _null_str().alias("v4_prod_modified_by"),
        _null_ts().alias("v4_last_deployed_prod"),
        "v4_note",
        "workspace_id",
        "workspace_version",
        "remote_version",
        F.coalesce(F.col("scan_timestamp"), F.col("u.u_scan_timestamp")).alias("scan_timestamp"),
    )
    return out


ASSESSMENT_COLUMNS = ("pipeline_id", "item_id", "item_display_name", "item_type", "name_key",
                      "git_sync_state", "v1_uncommitted_in_dev", "v2_promoted_while_dirty",
                      "v3_modified_after_commit", "v4_direct_edit_test", "v4_direct_edit_prod",
                      "pending_promotion", "is_violation", "severity", "last_promoted_at",
                      "promoted_to_stage", "promoted_by", "operation_id", "last_commit_at",
                      "last_commit_by", "last_commit_msg", "scan_timestamp")
