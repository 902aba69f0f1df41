"""Flattening landed responses into the scan's working tables.

Every function takes a *scan set* (see ``operators.scans``) and the landed
document tables, and returns one row per flattened element, keyed by
``scan_id`` so that one job can assess many scans (the latest of every
pipeline, or a pipeline's whole history) at once.

Documents are joined to the scan set on ``scan_id``.  The scan set is small
(one row per scan), so adaptive execution broadcasts it once its real size
is known and the document scans are filtered without a shuffle; if the
landing area is partitioned by ``scan_id`` the same join prunes partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagegate.functions.names import item_type, name_key
from stagegate.functions.rules import sync_state
from stagegate.functions.times import json_time
from stagegate.sources import landed as L

STAGE_LABELS = ("Dev", "Test", "Prod")


def scan_part(scans: DataFrame) -> DataFrame:
    """The scan set projected once, the same way for every document join.

    Every document table joins this one projection, so the broadcast of the
    scan set is planned once and reused by all of them.
    """
    return scans.select("scan_id", F.col("pipeline_id").alias("scan_pipeline_id"), "as_of",
                        F.col("repo_name").alias("scan_repo_name"),
                        "dev_workspace_id", "test_workspace_id", "prod_workspace_id")


def scan_documents(docs: DataFrame, scans: DataFrame, shape: L.Body) -> DataFrame:
    """De-duplicated documents of the scans in ``scans``, with the body's declared fields.

    Adds the scan's ``pipeline_id`` (as ``scan_pipeline_id``), ``as_of``,
    repository (``scan_repo_name``) and workspace ids, and the parsed body
    as ``doc`` -- NULL for an unreadable body.  No row filter is applied on
    the parse: every caller explodes an array of the document, and an
    unreadable body yields no elements.  (A filter would be pushed below the
    join with the scan set and parse every document of every scan, twice.)
    """
    return L.distinct_documents(docs.join(scan_part(scans), "scan_id"), shape)


def _nonblank(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


# --------------------------------------------------------------------------
# Dev version-control status
# --------------------------------------------------------------------------

def dev_git_status(scans: DataFrame, status_docs: DataFrame) -> DataFrame:
    """One row per changed Dev item, with its derived sync state.

    The status response lists only items with a pending change, so "tracked"
    here means "changed".  Commit hashes of the response are copied onto
    every row; the scan's ``as_of`` is the row's ``scan_timestamp``.
    """
    docs = scan_documents(status_docs, scans, L.STATUS_BODY)
    rows = docs.select(
        F.col("scan_pipeline_id").alias("pipeline_id"), "scan_id", "workspace_id", "as_of",
        F.col("doc.workspaceHead").alias("workspace_version"),
        F.col("doc.remoteCommitHash").alias("remote_version"),
        F.posexplode(L.elements(F.col("doc.items"))).alias("position", "c"))
    state = sync_state(F.col("c.workspaceChange"), F.col("c.remoteChange"), F.col("c.conflictType"))
    return rows.select(
        "pipeline_id", "scan_id", "workspace_id",
        F.col("c.itemMetadata.itemIdentifier.objectId").alias("item_id"),
        F.col("c.itemMetadata.displayName").alias("item_display_name"),
        item_type(F.col("c.itemMetadata.itemType")).alias("item_type"),
        name_key(F.col("c.itemMetadata.displayName")).alias("name_key"),
        state.alias("git_sync_state"),
        (state == F.lit("Uncommitted")).alias("is_uncommitted"),
        "workspace_version", "remote_version",
        F.col("as_of").alias("scan_timestamp"),
        F.col("c.workspaceChange").alias("workspace_change"),
        F.col("c.remoteChange").alias("remote_change"),
        F.col("c.conflictType").alias("conflict_type"),
    )


DEV_GIT_STATUS_COLUMNS = ("pipeline_id", "scan_id", "workspace_id", "item_id", "item_display_name",
                          "item_type", "name_key", "git_sync_state", "is_uncommitted",
                          "workspace_version", "remote_version", "scan_timestamp")


# --------------------------------------------------------------------------
# Test and Prod workspace items
# --------------------------------------------------------------------------

def downstream_items(scans: DataFrame, item_page_docs: DataFrame) -> DataFrame:
    """Every item of the scan's Test and Prod workspaces over all landed pages.

    The stage comes from which of the scan's workspaces the page belongs to.
    An item listed on two different pages stays twice; a page landed twice
    counts once.  Working columns ``stage_rank``, ``page`` and ``position``
    keep the listing order (Test before Prod, then page and array order).
    """
    docs = scan_documents(item_page_docs, scans, L.ITEMS_BODY)
    stage = (F.when(F.col("workspace_id") == F.col("test_workspace_id"), F.lit("Test"))
             .when(F.col("workspace_id") == F.col("prod_workspace_id"), F.lit("Prod")))
    rows = (docs.withColumn("stage", stage).where(F.col("stage").isNotNull())
            .select(F.col("scan_pipeline_id").alias("pipeline_id"), "scan_id", "workspace_id", "stage",
                    "page", "as_of", "landed_at",
                    F.posexplode(L.elements(F.col("doc.items"))).alias("position", "v")))
    return rows.select(
        "pipeline_id", "scan_id", "workspace_id", "stage",
        F.col("v.id").alias("item_id"),
        F.col("v.displayName").alias("item_display_name"),
        F.col("v.type").alias("item_type"),
        name_key(F.col("v.displayName")).alias("name_key"),
        F.col("as_of").alias("scan_timestamp"),
        F.when(F.col("stage") == F.lit("Test"), F.lit(0)).otherwise(F.lit(1)).alias("stage_rank"),
        "page", "position", "landed_at",
    )


DOWNSTREAM_COLUMNS = ("pipeline_id", "scan_id", "workspace_id", "stage", "item_id",
                      "item_display_name", "item_type", "name_key", "scan_timestamp")


# --------------------------------------------------------------------------
# Pipeline stages and the user directory
# --------------------------------------------------------------------------

def stage_directory(scans: DataFrame, stage_docs: DataFrame) -> DataFrame:
    """Stage id to stage name for each scanned pipeline.

    The landed display name is kept exactly when non-empty; unnamed stages
    fall back to Dev, Test, Prod by position, then 'Stage<i>'.  When an id
    repeats, the later position wins.
    """
    docs = scan_documents(stage_docs.drop("pipeline_id"), scans, L.STAGES_BODY)
    rows = docs.select(
        F.col("scan_pipeline_id").alias("pipeline_id"), "scan_id", "landed_at",
        F.posexplode(L.elements(F.col("doc.items"))).alias("position", "s"))
    fallback = F.coalesce(F.get(F.array(*[F.lit(x) for x in STAGE_LABELS]), F.col("position")),
                          F.concat(F.lit("Stage"), F.col("position").cast("string")))
    named = rows.select("pipeline_id", "scan_id", "landed_at", "position",
                        F.col("s.id").alias("stage_id"),
                        F.coalesce(_nonblank(F.col("s.displayName")), fallback).alias("stage_name"))
    latest = F.max_by(F.struct("stage_name", "position"), F.struct("position", "landed_at"))
    return (named.groupBy("pipeline_id", "scan_id", "stage_id").agg(latest.alias("w"))
            .select("pipeline_id", "scan_id", "stage_id", "w.stage_name",
                    F.col("w.position").cast("int").alias("position")))


def user_directory(scans: DataFrame, role_docs: DataFrame) -> DataFrame:
    """User id to readable name from the role lists of the scan's workspaces.

    The name is the first non-empty of principal name, display name and id.
    The first occurrence wins, taking workspaces in Dev, Test, Prod order and
    then list order.
    """
    docs = scan_documents(role_docs, scans, L.ROLES_BODY)
    rank = (F.when(F.col("workspace_id") == F.col("dev_workspace_id"), F.lit(0))
            .when(F.col("workspace_id") == F.col("test_workspace_id"), F.lit(1))
            .when(F.col("workspace_id") == F.col("prod_workspace_id"), F.lit(2)))
    rows = (docs.withColumn("ws_rank", rank).where(F.col("ws_rank").isNotNull())
            .select(F.col("scan_pipeline_id").alias("pipeline_id"), "scan_id", "ws_rank", "landed_at",
                    F.posexplode(L.elements(F.col("doc.items"))).alias("position", "r")))
    principal = F.col("r.principal")
    users = rows.select(
        "pipeline_id", "scan_id", "ws_rank", "position", "landed_at",
        principal.getField("id").alias("user_id"),
        F.coalesce(_nonblank(principal.getField("userPrincipalName")),
                   _nonblank(principal.getField("displayName")),
                   principal.getField("id")).alias("user_name"),
    ).where(F.col("user_id").isNotNull() & (F.col("user_id") != F.lit("")))
    first = F.min_by("user_name", F.struct("ws_rank", "position", "landed_at"))
    return users.groupBy("pipeline_id", "scan_id", "user_id").agg(first.alias("user_name"))


# --------------------------------------------------------------------------
# Deployment operations and their item steps
# --------------------------------------------------------------------------

def _operation_rows(docs: DataFrame) -> DataFrame:
    """One row per operation of the operation-list documents, times resolved."""
    rows = docs.select("*", F.posexplode(L.elements(F.col("doc.items")))
                       .alias("op_position", "o"))
    return rows.select(
        "*",
        F.col("o.id").alias("operation_id"),
        json_time(F.col("o.executionStartTime")).alias("created_at"),
        json_time(F.col("o.executionEndTime")).alias("completed_at"),
    ).drop("doc", "body", "is_readable")


def operation_times(operation_docs: DataFrame) -> DataFrame:
    """Resolved start and end instants of every listed operation, all scans.

    One row per (scan, operation); if an id repeats in a scan, the greater
    page, then the later list position, wins.
    """
    ops = _operation_rows(L.with_doc(operation_docs, L.OPERATIONS_BODY))
    winner = F.max_by(F.struct("pipeline_id", "created_at", "completed_at"),
                      F.struct("page", "op_position", "landed_at"))
    return (ops.groupBy("scan_id", "operation_id").agg(winner.alias("w"))
            .select("scan_id", "w.pipeline_id", "operation_id", "w.created_at", "w.completed_at"))


def scan_operations(scans: DataFrame, operation_docs: DataFrame) -> DataFrame:
    """Every listed operation of the scans, all times, with the raw stage and actor ids."""
    docs = scan_documents(operation_docs.drop("pipeline_id"), scans, L.OPERATIONS_BODY)
    ops = _operation_rows(docs)
    return ops.select(
        F.col("scan_pipeline_id").alias("pipeline_id"), "scan_id", "as_of", "page", "op_position",
        "operation_id",
        F.col("o.type").alias("operation_type"),
        F.col("o.status").alias("operation_status"),
        F.col("o.sourceStageId").alias("source_stage_id"),
        F.col("o.targetStageId").alias("target_stage_id"),
        F.col("o.performedBy.id").alias("actor_id"),
        "created_at", "completed_at",
    )


def resolve_stages(ops: DataFrame, stages: DataFrame) -> DataFrame:
    """Replace source and target stage ids by names; 'Unknown' for a miss.

    A scan's stage directory holds a handful of rows, so it is folded into
    one id-to-name map per scan and attached with a single join.
    """
    stage_map = (stages.where(F.col("stage_id").isNotNull())
                 .groupBy("scan_id")
                 .agg(F.map_from_entries(F.collect_list(F.struct("stage_id", "stage_name")))
                      .alias("stage_names")))
    joined = ops.join(stage_map, "scan_id", "left")

    def name(id_col: str) -> Column:
        return F.coalesce(F.try_element_at(F.col("stage_names"), F.col(id_col)), F.lit("Unknown"))
    return (joined.withColumn("source_stage", name("source_stage_id"))
            .withColumn("target_stage", name("target_stage_id"))
            .drop("stage_names"))


def resolve_actors(ops: DataFrame, users: DataFrame) -> DataFrame:
    """Replace the actor id by its directory name; unknown ids stay as they are."""
    directory = users.select("scan_id", F.col("user_id").alias("actor_id"), "user_name")
    joined = ops.join(directory, ["scan_id", "actor_id"], "left")
    return (joined.withColumn("triggered_by", F.when(_nonblank(F.col("actor_id")).isNotNull(),
                                                     F.coalesce("user_name", "actor_id")))
            .drop("user_name"))


def within_lookback(df: DataFrame, ts: str, days: int) -> DataFrame:
    """Rows at or after ``as_of`` minus ``days``; a NULL time is kept."""
    cutoff = F.col("as_of") - F.make_dt_interval(F.lit(days))
    return df.where(F.col(ts).isNull() | (F.col(ts) >= cutoff))


def deployment_steps(scans: DataFrame, operation_docs: DataFrame, detail_docs: DataFrame,
                     stages: DataFrame, users: DataFrame, lookback_days: int = 30) -> DataFrame:
    """One row per deployed item step of the operations within the lookback.

    Operations older than the lookback are dropped before their detail is
    attached.  An operation without detail, plan or steps gives one shell row
    whose item fields are NULL.
    """
    kept = within_lookback(scan_operations(scans, operation_docs), "created_at", lookback_days)
    ops = resolve_actors(resolve_stages(kept, stages), users)
    recent = detail_docs.drop("pipeline_id").join(
        kept.select("scan_id", "operation_id"), ["scan_id", "operation_id"], "left_semi")
    steps = (scan_documents(recent, scans, L.DETAIL_BODY)
             .select("scan_id", F.col("operation_id").alias("detail_operation_id"),
                     F.posexplode(L.elements(F.col("doc.items")))
                     .alias("step_position", "st")))
    # Steps are exploded before the join; an operation without a readable
    # detail, a plan or steps matches nothing and keeps one shell row.
    steps = ops.join(steps, (ops["scan_id"] == steps["scan_id"])
                     & (ops["operation_id"] == steps["detail_operation_id"]), "left").drop(steps["scan_id"])
    shell = F.col("step_position").isNull()
    return steps.select(
        "pipeline_id", "scan_id", "operation_id", "operation_status", "source_stage", "target_stage",
        "triggered_by", "created_at", "completed_at",
        F.col("st.sourceAndTarget.sourceItemId").alias("item_id"),
        F.col("st.sourceAndTarget.sourceItemDisplayName").alias("item_display_name"),
        F.when(~shell, item_type(F.col("st.sourceAndTarget.itemType"))).alias("item_type"),
        F.when(~shell, name_key(F.col("st.sourceAndTarget.sourceItemDisplayName"))).alias("name_key"),
        F.col("st.status").alias("item_deploy_status"),
        F.col("st.preDeploymentDiffState").alias("pre_deployment_state"),
        "operation_type", "step_position",
    )


DEPLOYMENT_STEP_COLUMNS = ("pipeline_id", "scan_id", "operation_id", "operation_status", "source_stage",
                           "target_stage", "triggered_by", "created_at", "completed_at", "item_id",
                           "item_display_name", "item_type", "name_key", "item_deploy_status",
                           "pre_deployment_state")


# --------------------------------------------------------------------------
# Commits and their changed paths
# --------------------------------------------------------------------------

def commit_paths(scans: DataFrame, commit_docs: DataFrame, change_docs: DataFrame) -> DataFrame:
    """Every changed path of the scan's commits, before unusable paths are dropped.

    Commits come from the scan's own repository; each is joined to its
    changed-paths document.  ``segments`` holds the non-empty pieces of the
    path between '/' characters.
    """
    commits = scan_documents(commit_docs, scans, L.COMMITS_BODY).where(F.col("repo_name") == F.col("scan_repo_name"))
    commit_rows = commits.select(
        F.col("scan_pipeline_id").alias("pipeline_id"), "scan_id", "page",
        F.posexplode(L.elements(F.col("doc.items"))).alias("commit_position", "c"))
    # Changed paths are exploded straight from the parsed document, before the
    # join, so the parse stays above the scan-set join and de-duplication.
    changes = (scan_documents(change_docs, scans, L.CHANGES_BODY)
               .select("scan_id", F.col("commit_id").alias("change_commit_id"),
                       F.posexplode(L.elements(F.col("doc.items")))
                       .alias("change_position", "ch")))
    paths = commit_rows.join(changes, (commit_rows["scan_id"] == changes["scan_id"])
                             & (F.col("c.commitId") == changes["change_commit_id"])).drop(changes["scan_id"])
    return paths.select(
        "pipeline_id", "scan_id", "page", "commit_position", "change_position",
        F.col("c.commitId").alias("commit_id"),
        F.col("ch.item.path").alias("path"),
        F.filter(F.split(F.col("ch.item.path"), "/"), lambda x: x != F.lit("")).alias("segments"),
        F.col("c.author.email").alias("commit_by"),
        json_time(F.col("c.author.date")).alias("commit_at"),
        F.left(F.col("c.comment"), F.lit(200)).alias("commit_msg"),
    )


def commit_items(paths: DataFrame) -> DataFrame:
    """One row per changed path that names an item.

    The item name is the first non-empty path piece cut before its first
    '.', so '/Sales v1.2.Report/x' names 'Sales v1' and '/.gitignore' the
    blank name.  Paths without any piece are dropped.
    """
    usable = paths.where(F.size("segments") > 0)
    repo_item = F.substring_index(F.get(F.col("segments"), 0), ".", 1)
    return usable.select(
        "pipeline_id", "scan_id", "commit_id", "path",
        repo_item.alias("repo_item_name"),
        name_key(repo_item).alias("name_key"),
        "commit_by", "commit_at", "commit_msg",
        "page", "commit_position", "change_position",
    )


COMMIT_ITEM_COLUMNS = ("pipeline_id", "commit_id", "path", "repo_item_name", "name_key", "commit_by",
                       "commit_at", "commit_msg")
