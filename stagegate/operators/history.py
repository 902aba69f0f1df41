"""Latest promotion and latest commit per item, and unverified downstream items.

All "latest per key" choices are grouped aggregates (``max_by`` / ``min_by``
over an explicit ordering struct) rather than windows: Spark combines them
map-side before the shuffle, so a hot key such as the blank name key of a
very large pipeline never has to be sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagegate.functions.names import item_type


def _newest(value: Column) -> Column:
    """Ordering struct (completion known, completion time, operation id, value).

    The maximum of this struct over a group is the value of the newest row
    where ``value`` is not NULL: completion time first (NULL lowest), then the
    greatest operation id.  Because a maximum of maxima is the maximum, the
    per-stage results can be re-aggregated to any-stage results exactly.
    """
    return F.when(value.isNotNull(),
                  F.struct(F.col("completed_at").isNotNull().alias("known"), F.col("completed_at").alias("at"),
                           F.col("operation_id").alias("op"), value.alias("value")))


def successful_promotions(steps: DataFrame) -> DataFrame:
    """Steps of succeeded operations with a non-blank name key.

    The step's own status is ignored: a failed step inside a succeeded
    operation still counts as deployed.
    """
    return steps.where((F.col("operation_status") == F.lit("Succeeded"))
                       & F.col("name_key").isNotNull() & (F.col("name_key") != F.lit("")))


def promotion_candidates(steps: DataFrame) -> DataFrame:
    """Per (name key, target stage): newest-value structs of every promotion column.

    Each column is chosen separately among the rows where it is not NULL, so
    one result may combine values of different operations.
    """
    return (successful_promotions(steps)
            .groupBy("pipeline_id", "scan_id", "name_key", "target_stage")
            .agg(F.max("completed_at").alias("last_promoted_at"),
                 F.max(_newest(F.col("triggered_by"))).alias("by"),
                 F.max(_newest(F.col("source_stage"))).alias("source"),
                 F.max(_newest(F.col("operation_id"))).alias("op"),
                 F.max(_newest(F.col("target_stage"))).alias("target")))


def last_promotion_by_stage(candidates: DataFrame) -> DataFrame:
    """Latest successful promotion per item name key and target stage."""
    return candidates.select("pipeline_id", "scan_id", "name_key", "target_stage", "last_promoted_at",
                             F.col("by.value").alias("promoted_by"),
                             F.col("source.value").alias("promoted_from_stage"),
                             F.col("op.value").alias("operation_id"))


def last_promotion(candidates: DataFrame) -> DataFrame:
    """Latest successful promotion per item name key, to any stage."""
    return (candidates.groupBy("pipeline_id", "scan_id", "name_key")
            .agg(F.max("last_promoted_at").alias("last_promoted_at"),
                 F.max("target").alias("target"), F.max("source").alias("source"),
                 F.max("by").alias("by"), F.max("op").alias("op"))
            .select("pipeline_id", "scan_id", "name_key", "last_promoted_at",
                    F.col("target.value").alias("promoted_to_stage"),
                    F.col("source.value").alias("promoted_from_stage"),
                    F.col("by.value").alias("promoted_by"),
                    F.col("op.value").alias("operation_id")))


def under_aliases(promotions_by_stage: DataFrame, aliases: dict[str, str] | None) -> DataFrame:
    """Last promotion per item and target stage, with stages called by their aliases.

    Names compare exactly; a name without an alias stays as it is.
    """
    if not aliases:
        return promotions_by_stage
    return (promotions_by_stage.replace(aliases, subset=["target_stage"])
            .groupBy("scan_id", "name_key", "target_stage").agg(F.max("last_promoted_at").alias("last_promoted_at")))


def unverified_items(downstream: DataFrame, promotions_by_stage: DataFrame) -> DataFrame:
    """Test and Prod items without a successful promotion of their name into that stage.

    Stage names are compared exactly, so a pipeline whose stages are called
    'Production' never verifies its Prod items, and a blank name key is
    always unverified.  Repeated listings stay repeated.  Severity is
    CRITICAL in Prod and MEDIUM in Test.
    """
    verified = promotions_by_stage.select("scan_id", "name_key", F.col("target_stage").alias("stage"))
    missing = downstream.join(verified, ["scan_id", "name_key", "stage"], "left_anti")
    return missing.withColumn(
        "severity", F.when(F.col("stage") == F.lit("Prod"), F.lit("CRITICAL")).otherwise(F.lit("MEDIUM")))


UNVERIFIED_COLUMNS = ("pipeline_id", "stage", "item_id", "item_display_name", "item_type", "name_key",
                      "severity")


def stage_alias_false_alarms(unverified: DataFrame, promotions_by_stage: DataFrame,
                             aliases: dict[str, str]) -> DataFrame:
    """Unverified items that a promotion into an alias of their stage verifies, and when it was."""
    verified = under_aliases(promotions_by_stage, aliases).select(
        "scan_id", "name_key", F.col("target_stage").alias("stage"), "last_promoted_at")
    return unverified.join(verified, ["scan_id", "name_key", "stage"]).select(*UNVERIFIED_COLUMNS, "last_promoted_at")


def last_commits(items: DataFrame) -> DataFrame:
    """The newest commit per item name key (the blank key included).

    The whole row with the greatest commit time wins, NULL times lowest; a
    tie goes to the row seen first (page, then list position, then changed
    path position).
    """
    order = F.struct(F.col("commit_at").isNotNull(), F.col("commit_at"),
                     -F.col("page"), -F.col("commit_position"), -F.col("change_position"))
    row = F.struct("repo_item_name", "commit_id", "commit_by", "commit_at", "commit_msg")
    return (items.groupBy("pipeline_id", "scan_id", "name_key")
            .agg(F.max_by(row, order).alias("w"))
            .select("pipeline_id", "scan_id", "name_key", "w.repo_item_name",
                    F.col("w.commit_id").alias("last_commit_id"),
                    F.col("w.commit_by").alias("last_commit_by"),
                    F.col("w.commit_at").alias("last_commit_at"),
                    F.col("w.commit_msg").alias("last_commit_msg")))


LAST_COMMIT_COLUMNS = ("pipeline_id", "name_key", "repo_item_name", "last_commit_id", "last_commit_by",
                       "last_commit_at", "last_commit_msg")


def promotion_lead_time(last_commits: DataFrame, steps: DataFrame) -> DataFrame:
    """Per item: its newest commit and the first successful promotion after it, per stage.

    For every name key with a commit, the earliest completion of a successful
    promotion into Test and into Prod at or after the newest commit time,
    and the hours in between (NULL while still waiting).  One join on
    (scan, name key) and one grouped aggregate; promotions are reduced to
    their completion times before the join.
    """
    promotions = (successful_promotions(steps).where(F.col("completed_at").isNotNull())
                  .select("scan_id", "name_key", "target_stage", "completed_at"))
    commits = last_commits.where(F.col("last_commit_at").isNotNull() & (F.col("name_key") != F.lit("")))
    after = commits.join(promotions, ["scan_id", "name_key"], "left").where(
        F.col("completed_at").isNull() | (F.col("completed_at") >= F.col("last_commit_at")))

    def first_into(stage: str) -> Column:
        return F.min(F.when(F.col("target_stage") == F.lit(stage), F.col("completed_at")))
    out = (after.groupBy("pipeline_id", "scan_id", "name_key", "last_commit_id", "last_commit_at")
           .agg(first_into("Test").alias("promoted_to_test_at"), first_into("Prod").alias("promoted_to_prod_at")))
    # Keys whose promotions all predate the commit were filtered out above; add them back as waiting.
    waiting = commits.join(out.select("scan_id", "name_key"), ["scan_id", "name_key"], "left_anti").select(
        "pipeline_id", "scan_id", "name_key", "last_commit_id", "last_commit_at",
        F.lit(None).cast("timestamp").alias("promoted_to_test_at"),
        F.lit(None).cast("timestamp").alias("promoted_to_prod_at"))
    both = out.unionByName(waiting)

    def hours(ts: str) -> Column:
        return ((F.unix_micros(F.col(ts)) - F.unix_micros(F.col("last_commit_at"))) / F.lit(3.6e9))
    return both.select("pipeline_id", "name_key", "last_commit_id", "last_commit_at", "promoted_to_test_at",
                       hours("promoted_to_test_at").alias("hours_to_test"), "promoted_to_prod_at",
                       hours("promoted_to_prod_at").alias("hours_to_prod"))


def deployed_versions(items: DataFrame, steps: DataFrame) -> DataFrame:
    """Per item promoted into Test or Prod: the commit that stage holds, and how many newer ones wait.

    Test holds what Dev had at the last promotion into Test; Prod holds what
    Test had at the last promotion into Prod, so its content left Dev with the
    promotion into Test before that.  Without one, its commit is unknown (NULL).
    """
    key = ["pipeline_id", "scan_id", "name_key"]
    promotions = (successful_promotions(steps)
                  .where(F.col("completed_at").isNotNull() & F.col("target_stage").isin("Test", "Prod"))
                  .select(*key, "target_stage", "completed_at").distinct())
    latest = promotions.groupBy(*key, F.col("target_stage").alias("stage")).agg(
        F.max("completed_at").alias("promoted_at"))
    into_test = promotions.where(F.col("target_stage") == F.lit("Test")).select(*key, "completed_at")
    held = (latest.join(into_test, key, "left").groupBy(*key, "stage", "promoted_at")
            .agg(F.max(F.when(F.col("completed_at") <= F.col("promoted_at"), F.col("completed_at")))
                 .alias("content_at")))
    commits = items.where(F.col("commit_at").isNotNull()).select(*key, "commit_id", "commit_at").distinct()
    newest = F.max(F.when(F.col("commit_at") <= F.col("content_at"), F.struct("commit_at", "commit_id")))
    waiting = F.count_distinct(F.when(F.col("commit_at") > F.col("content_at"), F.col("commit_id")))
    return (held.join(commits, key, "left").groupBy(*key, "stage", "promoted_at", "content_at")
            .agg(newest.alias("commit"), waiting.alias("waiting"))
            .select("pipeline_id", "name_key", "stage", "promoted_at", "content_at", "commit.commit_id",
                    "commit.commit_at", F.when(F.col("content_at").isNotNull(), F.col("waiting")).alias("commits_behind")))


def unproven_clearances(downstream: DataFrame, steps: DataFrame) -> DataFrame:
    """Test and Prod items whose name was promoted, but never an item of their type whose own step succeeded.

    The rules clear an item by its name alone, once an operation succeeded.
    """
    done = successful_promotions(steps).groupBy("scan_id", "name_key", F.col("target_stage").alias("stage"),
                                                item_type(F.col("item_type")).alias("type")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.bool_or(F.coalesce(F.col("item_deploy_status") == "Succeeded", F.lit(False))).alias("succeeded"))
    by_type = F.map_from_entries(F.collect_list(F.struct("type", "succeeded")))  # an item name has few types
    cleared = done.groupBy("scan_id", "name_key", "stage").agg(F.sum("steps").alias("clearing_steps"), by_type.alias("types"))
    own = F.try_element_at("types", item_type(F.col("item_type")))
    return (downstream.join(cleared, ["scan_id", "name_key", "stage"]).where(F.coalesce(~own, F.lit(True)))
            .select("pipeline_id", "stage", "item_id", "item_display_name", "item_type", "name_key",
                    F.when(own.isNull(), "other_type").otherwise("failed_step").alias("reason"), "clearing_steps"))


def deployment_performance(operations: DataFrame) -> DataFrame:
    """Per pipeline, stage and week: deployments, failures, and hours until the next success after a failure."""
    newest = F.max_by(F.struct("pipeline_id", "operation_status", "target_stage", "completed_at"),
                      F.struct("page", "op_position"))
    ended = (operations.groupBy("scan_id", "operation_id").agg(newest.alias("o")).select("o.*")
             .where("completed_at is not null").withColumn("ended", F.unix_micros("completed_at")))
    later = (Window.partitionBy("pipeline_id", "target_stage").orderBy("ended").rangeBetween(1, Window.unboundedFollowing))
    failed = F.coalesce(F.col("operation_status") == "Failed", F.lit(False))
    next_success = F.min(F.when(F.col("operation_status") == "Succeeded", F.col("ended"))).over(later)
    hours = F.when(failed, (F.col("next_success") - F.col("ended")) / F.lit(3.6e9))
    return (ended.withColumn("next_success", next_success).withColumns({"hours": hours, "failed": failed})
            .groupBy("pipeline_id", F.col("target_stage").alias("stage"),
                     F.date_trunc("week", "completed_at").cast("date").alias("week"))
            .agg(F.count(F.lit(1)).alias("operations"), F.count_if("failed").alias("failed"),
                 (F.count_if("failed") / F.count(F.lit(1)) * 100).alias("failure_rate"),
                 F.avg("hours").alias("recovery_hours"),
                 F.count_if(F.col("failed") & F.col("hours").isNull()).alias("unrecovered")))
