"""Full item listings of workspaces and of the repository's main branch.

Unlike the Dev status, which names only changed items, these listings hold
every item, and for workspaces its last modification.  They show edits that
went past commits and promotions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagegate.functions.names import item_type, name_key
from stagegate.functions.rules import drift_window
from stagegate.functions.times import hours_between, json_time
from stagegate.operators.ingest import STAGE_LABELS, resolve_actors, scan_documents
from stagegate.sources import landed as L


def workspace_items(scans: DataFrame, workspace_item_docs: DataFrame) -> DataFrame:
    """Every listed item of the scans' three workspaces, with its last modification."""
    docs = scan_documents(workspace_item_docs, scans, L.LISTING_BODY)
    stage = F.coalesce(*[F.when(F.col("workspace_id") == F.col(f"{s.lower()}_workspace_id"), F.lit(s))
                         for s in STAGE_LABELS])
    rows = (docs.withColumn("stage", stage).where(F.col("stage").isNotNull())
            .select(F.col("scan_pipeline_id").alias("pipeline_id"), "scan_id", "stage", "as_of",
                    F.explode(L.elements(F.col("doc.items"))).alias("v")))
    return rows.select(
        "pipeline_id", "scan_id", "stage", "as_of",
        F.col("v.id").alias("item_id"), F.col("v.displayName").alias("item_display_name"),
        F.col("v.type").alias("item_type"), name_key(F.col("v.displayName")).alias("name_key"),
        json_time(F.col("v.modifiedDateTime")).alias("modified_at"), F.col("v.modifiedBy.id").alias("modifier_id"))


def repository_keys(scans: DataFrame, repo_item_docs: DataFrame) -> DataFrame:
    """The distinct name keys that each scan lists on its repository's main branch."""
    docs = scan_documents(repo_item_docs, scans, L.REPOSITORY_BODY)
    items = docs.select("scan_id", F.explode(L.elements(F.col("doc.items"))).alias("v"))
    return items.select("scan_id", name_key(F.col("v.metadata.displayName")).alias("name_key")).distinct()


def repository_items(scans: DataFrame, repo_item_docs: DataFrame) -> DataFrame:
    """Every item that each scan lists on its repository's main branch, with its folder."""
    docs = scan_documents(repo_item_docs, scans, L.REPOSITORY_BODY)
    return docs.select("scan_id", F.explode(L.elements(F.col("doc.items"))).alias("v")).select(
        "scan_id", "v.path", name_key(F.col("v.metadata.displayName")).alias("name_key"),
        item_type(F.col("v.metadata.type")).alias("item_type"))


def with_baseline(items: DataFrame, last_commits: DataFrame, promotions_by_stage: DataFrame) -> DataFrame:
    """Listed items with ``baseline_at``: their last commit in Dev, their last promotion downstream."""
    committed = last_commits.select("scan_id", "name_key", F.lit("Dev").alias("stage"),
                                    F.col("last_commit_at").alias("baseline_at"))
    promoted = (promotions_by_stage.where(F.col("target_stage").isin("Test", "Prod"))
                .select("scan_id", "name_key", "target_stage", "last_promoted_at"))
    return items.join(committed.union(promoted), ["scan_id", "name_key", "stage"], "left")


def edits_outside_process(items: DataFrame, last_commits: DataFrame, promotions_by_stage: DataFrame,
                          users: DataFrame) -> DataFrame:
    """Items modified in Dev after their last commit, or downstream after their last promotion.

    Items without a commit or promotion to compare with are left out.
    """
    edits = (with_baseline(items, last_commits, promotions_by_stage)
             .where(F.col("modified_at") > F.col("baseline_at"))
             .withColumnRenamed("modifier_id", "actor_id"))
    hours = hours_between(F.col("baseline_at"), F.col("modified_at"))
    return resolve_actors(edits, users).select(
        "pipeline_id", "stage", "item_id", "item_display_name", "item_type", "name_key", "modified_at",
        F.col("triggered_by").alias("modified_by"), "baseline_at", hours.alias("drift_hours"),
        drift_window(hours).alias("drift_window"))


WRITING_ROLES = ("Admin", "Member", "Contributor")


def access_review(scans: DataFrame, role_docs: DataFrame, users: DataFrame, items: DataFrame, operations: DataFrame) -> DataFrame:
    """Who can change each workspace, what they changed there, and whether their write access goes unused.

    ``items`` are listed items with their baseline.  Of several roles the most
    powerful counts; unknown ones come after the known, in alphabetical order.
    """
    stage = F.coalesce(*[F.when(F.col("workspace_id") == F.col(f"{s.lower()}_workspace_id"), F.lit(s)) for s in STAGE_LABELS])
    power = F.coalesce(*[F.when(F.col("v.role") == r, i) for i, r in enumerate((*WRITING_ROLES, "Viewer"))],
                       F.when(F.col("v.role").isNotNull(), 4), F.lit(5))
    assigned = (scan_documents(role_docs, scans, L.ROLES_BODY).withColumn("stage", stage).where("stage is not null")
                .select(F.col("scan_pipeline_id").alias("pipeline_id"), "scan_id", "stage",
                        F.explode(L.elements(F.col("doc.items"))).alias("v"))
                .withColumn("user_id", F.col("v.principal.id")).where("user_id <> ''")
                .groupBy("pipeline_id", "scan_id", "stage", "user_id")
                .agg(F.min(F.struct(power.alias("power"), F.col("v.role").alias("role"))).alias("r")))
    edited = items.groupBy("scan_id", "stage", F.col("modifier_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("items_edited"), F.count_if(F.col("modified_at") > F.col("baseline_at")).alias("edits_outside"))
    deployed = operations.groupBy("scan_id", F.col("actor_id").alias("user_id")).agg(
        F.count_distinct("operation_id").alias("deployments"))
    return (assigned.join(users.select("scan_id", "user_id", "user_name"), ["scan_id", "user_id"], "left")
            .join(edited, ["scan_id", "stage", "user_id"], "left").join(deployed, ["scan_id", "user_id"], "left")
            .fillna(0, ["items_edited", "edits_outside", "deployments"])
            .select("pipeline_id", "stage", "user_id", "user_name", "r.role", "items_edited", "edits_outside", "deployments",
                    (F.coalesce(F.col("r.role").isin(*WRITING_ROLES), F.lit(False))
                     & (F.col("items_edited") == 0) & (F.col("deployments") == 0)).alias("unused")))


def full_git_status(scans: DataFrame, git_status: DataFrame, status_docs: DataFrame, workspace_item_docs: DataFrame,
                    repo_item_docs: DataFrame) -> DataFrame:
    """Every item of Dev and of the repository with its sync state.

    The Dev status names changed items only; those rows stay as they are.
    Other Dev items are Committed when the repository has an item of the same
    name key and type, else NotInGit.  Repository items that Dev lacks are
    NotInWorkspace.  Where a response that decides this is missing, the state
    is Unknown.
    """
    item = ("scan_id", "name_key", "item_type")
    listings = scan_documents(workspace_item_docs, scans, L.LISTING_BODY).where("workspace_id = dev_workspace_id")
    repository = scan_documents(repo_item_docs, scans, L.REPOSITORY_BODY)

    def landed(docs: DataFrame, name: str) -> DataFrame:
        return docs.where("doc is not null").select("scan_id").distinct().withColumn(name, F.lit(True))

    known = (scans.select("scan_id").join(landed(scan_documents(status_docs, scans, L.STATUS_BODY), "status"), "scan_id", "left")
             .join(landed(listings, "listing"), "scan_id", "left").join(landed(repository, "repository"), "scan_id", "left"))
    dev = listings.select(F.col("scan_pipeline_id").alias("pipeline_id"), "scan_id",
                          F.explode(L.elements(F.col("doc.items"))).alias("v")).select(
        "pipeline_id", "scan_id", F.col("v.id").alias("item_id"), F.col("v.displayName").alias("item_display_name"),
        item_type(F.col("v.type")).alias("item_type"), name_key(F.col("v.displayName")).alias("name_key"))
    in_git = repository.select(F.col("scan_pipeline_id").alias("pipeline_id"), "scan_id",
                               F.explode(L.elements(F.col("doc.items"))).alias("v")).select(
        "pipeline_id", "scan_id", F.lit(None).cast("string").alias("item_id"),
        F.col("v.metadata.displayName").alias("item_display_name"),
        item_type(F.col("v.metadata.type")).alias("item_type"),
        name_key(F.col("v.metadata.displayName")).alias("name_key"))
    unchanged = (dev.join(git_status.select("scan_id", "item_id"), ["scan_id", "item_id"], "left_anti")
                 .join(in_git.select(*item).distinct().withColumn("matched", F.lit(True)), list(item), "left")
                 .join(known, "scan_id")
                 .withColumn("git_sync_state", F.when(F.col("status").isNull() | F.col("repository").isNull(), "Unknown")
                             .when(F.col("matched"), "Committed").otherwise("NotInGit")))
    only_in_git = (in_git.join(dev.select(*item).unionByName(git_status.select(*item)), list(item), "left_anti")
                   .join(known, "scan_id")
                   .withColumn("git_sync_state", F.when(F.col("listing"), "NotInWorkspace").otherwise("Unknown")))
    columns = ("pipeline_id", "item_id", "item_display_name", "item_type", "name_key", "git_sync_state")
    return git_status.select(*columns).unionByName(unchanged.select(*columns)).unionByName(only_in_git.select(*columns))


def dirty_promotion_check(assessment: DataFrame, items: DataFrame, promotions_by_stage: DataFrame) -> DataFrame:
    """Whether the uncommitted edit of an item promoted while uncommitted was promoted, or came later.

    The edit was promoted when the item's last edit in Dev is no later than
    its last promotion into Test.
    """
    edited = (items.where("stage = 'Dev'").groupBy("scan_id", "item_id").agg(F.max("modified_at").alias("modified_at")))
    left_dev = promotions_by_stage.where("target_stage = 'Test'").select(
        "scan_id", "name_key", F.col("last_promoted_at").alias("left_dev_at"))
    verdict = (F.when(F.col("modified_at") <= F.col("left_dev_at"), "confirmed")
               .when(F.col("modified_at") > F.col("left_dev_at"), "edited_later").otherwise("unknown"))
    return (assessment.where("v2_promoted_while_dirty").join(edited, ["scan_id", "item_id"], "left")
            .join(left_dev, ["scan_id", "name_key"], "left")
            .select("pipeline_id", "item_id", "item_display_name", "item_type", "name_key", "severity", "modified_at",
                    "left_dev_at", verdict.alias("verdict")))
