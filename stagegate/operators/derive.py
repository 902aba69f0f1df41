"""Build the dashboard's inventory and violation tables from scan results.

The inventory has one row per item that a scan lists in its Dev, Test and Prod
workspaces.  Items are matched by name key: the presence flags tell which
workspaces, and whether the repository's main branch, hold an item of that
key.  An item is 'Unsynced' while its key has a pending change in Dev.

Violations: UNSYNCED for a Dev row whose item is uncommitted,
UNCOMMITTED_PROMOTION for a Test or Prod row whose item was promoted while
uncommitted, ORPHANED_OBJECT for a Test or Prod row that neither Dev nor the
repository knows.  One row can break several rules.  ``detected_at`` is the
scan time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagegate.operators.ingest import STAGE_LABELS
from stagegate.sources.model import INVENTORY_COLUMNS, VIOLATION_COLUMNS

ITEM = ["scan_id", "name_key"]


def listed_objects(scans: DataFrame, items: DataFrame, repository_keys: DataFrame, git_status: DataFrame,
                   assessment: DataFrame) -> DataFrame:
    """Inventory rows with ``detected_at`` and ``violation_types``, the rules each row breaks.

    What is known about an item is first reduced to one row per name key, so
    the listing is joined once.
    """
    presence = items.groupBy(*ITEM).agg(
        *[F.bool_or(F.col("stage") == F.lit(s)).alias(f"exists_in_{s.lower()}") for s in STAGE_LABELS])
    pending = git_status.groupBy(*ITEM).agg(F.bool_or(F.col("git_sync_state") != F.lit("Committed")).alias("pending"))
    rules = assessment.groupBy(*ITEM).agg(F.bool_or("v1_uncommitted_in_dev").alias("v1"),
                                          F.bool_or("v2_promoted_while_dirty").alias("v2"))
    known = (presence.join(repository_keys.withColumn("in_git", F.lit(True)), ITEM, "left")
             .join(pending, ITEM, "left").join(rules, ITEM, "left")
             .withColumn("exists_in_git", F.coalesce("in_git", F.lit(False))))
    in_dev = F.col("stage") == F.lit("Dev")
    broken = F.array_compact(F.array(
        F.when(in_dev & F.col("v1"), F.lit("UNSYNCED")),
        F.when(~in_dev & F.col("v2"), F.lit("UNCOMMITTED_PROMOTION")),
        F.when(~in_dev & ~F.col("exists_in_dev") & ~F.col("exists_in_git"), F.lit("ORPHANED_OBJECT"))))
    return (items.join(known, ITEM).join(scans.select("scan_id", "triplet_name"), "scan_id")
            .withColumn("sync_state", F.when(F.col("pending"), F.lit("Unsynced")).otherwise(F.lit("Synced")))
            .withColumns({"workspace": F.col("stage"), "object_type": F.col("item_type"),
                          "object_name": F.col("item_display_name"), "last_modified": F.col("modified_at")})
            .select(*INVENTORY_COLUMNS, F.col("as_of").alias("detected_at"), broken.alias("violation_types")))


def violation_records(objects: DataFrame) -> DataFrame:
    """One record per rule that a listed object breaks."""
    return objects.withColumn("violation_type", F.explode("violation_types")).select(*VIOLATION_COLUMNS)
