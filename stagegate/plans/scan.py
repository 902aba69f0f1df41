"""Scan-chain jobs over a landing area: ``job(spark, data_dir) -> DataFrame``.

Each job reads the landed tables stored as ``<data_dir>/<table>.parquet``,
works on every pipeline's newest complete scan, and returns the result
with a fixed column list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagegate.operators import assessment as A
from stagegate.operators import history as H
from stagegate.operators import ingest as I
from stagegate.operators import listings as W
from stagegate.operators import rollout as R
from stagegate.operators import scans as S
from stagegate.plans.frames import ScanFrames
from stagegate.session import materialize, run_folder
from stagegate.sinks.snapshots import SnapshotStore
from stagegate.sources.landed import LandedTables

# Other names that pipelines commonly give to their Dev and Prod stages.
STAGE_ALIASES = {"Development": "Dev", "Production": "Prod"}


def latest_complete_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline, the newest complete scan that every snapshot job reads."""
    return S.latest_complete_scans(LandedTables.read(spark, data_dir).scan_runs)


def dev_git_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed Dev items of each pipeline's latest scan, with their sync state."""
    return ScanFrames.latest(spark, data_dir).git_status.select(*I.DEV_GIT_STATUS_COLUMNS)


def downstream_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Test and Prod item of each pipeline's latest scan."""
    return ScanFrames.latest(spark, data_dir).downstream.select(*I.DOWNSTREAM_COLUMNS)


def stage_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage id to stage name per pipeline, with positional fallbacks."""
    return ScanFrames.latest(spark, data_dir).stages.select("pipeline_id", "stage_id", "stage_name", "position")


def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """User id to readable name per pipeline, from its three workspaces' role lists."""
    return ScanFrames.latest(spark, data_dir).users.select("pipeline_id", "user_id", "user_name")


def operation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC start and end instants of every listed operation of every scan."""
    return I.operation_times(LandedTables.read(spark, data_dir).operation_docs)


def deployment_steps(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Deployed item steps of each pipeline's operations within the 30-day lookback.

    They are also published as the deployments snapshot table of the store at
    ``target``, a fresh folder under the shared checkpoint root when not given.
    """
    f = ScanFrames.latest(spark, data_dir)
    steps = materialize(f.deployments, "deployment-steps")
    SnapshotStore(spark, target or run_folder(spark, "deployments")).write_scans(f.scans, {"deployments": steps})
    return steps.select(*I.DEPLOYMENT_STEP_COLUMNS)


def commit_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed item paths of each pipeline's landed commits, with their name keys."""
    return ScanFrames.latest(spark, data_dir).commit_items.select(*I.COMMIT_ITEM_COLUMNS)


def last_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest commit per item name key of each pipeline."""
    return ScanFrames.latest(spark, data_dir).last_commits.select(*H.LAST_COMMIT_COLUMNS)


def last_promotion_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successful promotion per item and target stage within the lookback."""
    return ScanFrames.latest(spark, data_dir).promotions_by_stage.select(
        "pipeline_id", "name_key", "target_stage", "last_promoted_at", "promoted_by",
        "promoted_from_stage", "operation_id")


def last_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successful promotion per item to any stage within the lookback."""
    return ScanFrames.latest(spark, data_dir).last_promotion.select(
        "pipeline_id", "name_key", "last_promoted_at", "promoted_to_stage", "promoted_from_stage",
        "promoted_by", "operation_id")


def unverified_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test and Prod items with no successful promotion of their name into that stage."""
    return ScanFrames.latest(spark, data_dir).unverified.select(*H.UNVERIFIED_COLUMNS)


def stage_alias_false_alarms(spark: SparkSession, data_dir: str,
                             aliases: dict[str, str] | None = None) -> DataFrame:
    """Items reported as unverified only because their pipeline calls its stages by other names."""
    f = ScanFrames.latest(spark, data_dir)
    return H.stage_alias_false_alarms(f.unverified, f.promotions_by_stage, STAGE_ALIASES if aliases is None else aliases)


def edits_outside_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items edited in Dev after their last commit, or in Test or Prod after their last promotion."""
    f = ScanFrames.latest(spark, data_dir)
    return W.edits_outside_process(f.workspace_items, f.last_commits, f.promotions_by_stage, f.users)


def deployed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which commit of each item Test and Prod hold, and how many newer commits wait."""
    f = ScanFrames.latest(spark, data_dir)
    return H.deployed_versions(f.commit_items, f.deployments)


def assessment(spark: SparkSession, data_dir: str, stage_aliases: dict[str, str] | None = None) -> DataFrame:
    """Every tracked or unverified item of each pipeline scored against the release rules.

    With ``stage_aliases``, promotions into a stage of another name verify the items of Test and Prod too.
    """
    return ScanFrames.latest(spark, data_dir, stage_aliases=stage_aliases).assessment.select(*A.ASSESSMENT_COLUMNS)


def promotion_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from each item's newest commit to its next successful promotion into Test and Prod."""
    f = ScanFrames.latest(spark, data_dir)
    return H.promotion_lead_time(f.last_commits, f.deployments)


def full_git_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of Dev and of the repository with its sync state, unchanged ones included."""
    f = ScanFrames.latest(spark, data_dir)
    return W.full_git_status(f.scans, f.git_status, f.landed.status_docs, f.landed.listing("workspace_item_docs"),
                             f.landed.listing("repo_item_docs"))


def dirty_promotion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether items flagged as promoted while uncommitted really had their edit promoted."""
    f = ScanFrames.latest(spark, data_dir)
    return W.dirty_promotion_check(f.assessment, f.workspace_items, f.promotions_by_stage)


def unproven_clearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test and Prod items cleared only by a namesake of another type or by a failed step."""
    f = ScanFrames.latest(spark, data_dir)
    return H.unproven_clearances(f.downstream, f.deployments)


def deployment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployments, failures and recovery times per pipeline, stage and week."""
    return H.deployment_performance(ScanFrames.latest(spark, data_dir).operations)


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who can change each workspace, who did so outside the process, and whose access goes unused."""
    f = ScanFrames.latest(spark, data_dir)
    items = W.with_baseline(f.workspace_items, f.last_commits, f.promotions_by_stage)
    return W.access_review(f.scans, f.landed.role_docs, f.users, items, I.scan_operations(f.scans, f.landed.operation_docs))


def commit_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each commit has come: none, some or all of its items in Test and in Prod."""
    return R.commit_rollout(ScanFrames.latest(spark, data_dir).arrivals)


def release_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that wait for Test, grouped so that releasing a group splits no commit."""
    return R.release_groups(ScanFrames.latest(spark, data_dir).arrivals)
