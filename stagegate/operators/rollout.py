"""How commits travel through the stages, item by item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagegate.operators.components import tied_groups
from stagegate.operators.history import successful_promotions
from stagegate.session import materialize

ITEM = ("pipeline_id", "scan_id", "name_key", "item_type")


def changed_items(commit_items: DataFrame, repository_items: DataFrame) -> DataFrame:
    """The repository items that each commit changes, with the commit's time.

    A commit changes an item when one of its paths lies in the item's folder.
    Every folder above a changed path is looked up by equality.
    """
    commit = ("pipeline_id", "scan_id", "commit_id")
    pieces = F.split("path", "/")
    above = F.when(F.size(pieces) > 1, F.transform(F.sequence(F.lit(1), F.size(pieces) - 1),
                                                   lambda n: F.array_join(F.slice(pieces, 1, n), "/")))
    folders = commit_items.select(*commit, F.explode(above).alias("path")).distinct()
    times = commit_items.groupBy(*commit).agg(F.max("commit_at").alias("commit_at")).where("commit_at is not null")
    items = repository_items.where("name_key <> ''").select("scan_id", "path", "name_key", "item_type").distinct()
    return (folders.join(items, ["scan_id", "path"]).select(*ITEM, "commit_id").distinct()
            .join(times, list(commit)))


def arrivals(changes: DataFrame, steps: DataFrame) -> DataFrame:
    """When each changed item reached Test after its commit, and Prod after that (NULL while waiting).

    Commits and promotions of an item are read together from the latest back,
    so no commit is paired with every promotion.
    """
    promotions = successful_promotions(steps).where("completed_at is not null and target_stage in ('Test', 'Prod')")
    events = changes.withColumnRenamed("commit_at", "at").unionByName(
        promotions.select(*ITEM, F.col("completed_at").alias("at"), "target_stage").distinct(), allowMissingColumns=True)
    from_here_on = Window.partitionBy(*ITEM).orderBy(F.desc("at"))
    into_prod = F.min(F.when(F.col("target_stage") == "Prod", F.col("at"))).over(from_here_on)
    into_test = F.min(F.when(F.col("target_stage") == "Test", F.struct("at", "prod_at"))).over(from_here_on)
    return (events.withColumn("prod_at", into_prod).withColumn("reached", into_test).where("commit_id is not null")
            .select(*ITEM, "commit_id", F.col("at").alias("commit_at"), F.col("reached.at").alias("test_at"),
                    F.col("reached.prod_at").alias("prod_at")))


def commit_rollout(arrived: DataFrame) -> DataFrame:
    """Per commit and stage: how many of its items have arrived, and when the last one did."""
    stages = F.array(*(F.struct(F.lit(stage).alias("stage"), F.count(at).alias("arrived"), F.max(at).alias("last_at"))
                       for stage, at in (("Test", "test_at"), ("Prod", "prod_at"))))
    counts = (arrived.groupBy("pipeline_id", "scan_id", "commit_id", "commit_at")
              .agg(F.count(F.lit(1)).alias("items"), stages.alias("stages"))
              .select("pipeline_id", "commit_id", "commit_at", "items", F.inline("stages")))
    state = F.when(F.col("arrived") == 0, "none").when(F.col("arrived") < F.col("items"), "partial").otherwise("complete")
    return counts.select("pipeline_id", "commit_id", "stage", "commit_at", "items", "arrived", state.alias("state"),
                         F.when(state == "complete", F.col("last_at")).alias("complete_at"))


def release_groups(arrived: DataFrame) -> DataFrame:
    """Items that wait for Test, grouped so that releasing a group splits no commit.

    Items that wait for the same commit belong together, also through others.
    A group is named after its first item.
    """
    waiting = materialize(arrived.where("test_at is null").select(
        F.struct("pipeline_id", "name_key", "item_type").alias("node"),
        F.struct("pipeline_id", "commit_id").alias("hub"), "commit_at"), "waiting-items")
    grouped = materialize(waiting.join(tied_groups(waiting), "node"), "release-groups")
    items = grouped.select("first", "node").distinct()
    sizes = items.groupBy("first").agg(F.count(F.lit(1)).alias("group_items"))
    commits = (grouped.select("first", "hub", "commit_at").distinct().groupBy("first")
               .agg(F.count(F.lit(1)).alias("group_commits"), F.min("commit_at").alias("oldest_commit_at")))
    return items.join(sizes, "first").join(commits, "first").select(
        "node.*", F.concat_ws(".", "first.name_key", "first.item_type").alias("group_name"),
        "group_items", "group_commits", "oldest_commit_at")
