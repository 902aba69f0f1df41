"""The scheduled scan end to end, snapshot publishing and the reporting-view refresh.

Output folders default to a fresh folder under the shared checkpoint root
(``spark.checkpoint.dir``); pass ``target`` to publish into a fixed store.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagegate.functions.rules import count_where, percent_rounded
from stagegate.operators import diagnostics as G
from stagegate.operators import views as V
from stagegate.plans.frames import ScanFrames
from stagegate.session import run_folder
from stagegate.sinks.catalog import install_views
from stagegate.sinks.conform import conform_snapshot, overflow, overflow_report
from stagegate.sinks.snapshots import SNAPSHOT_TABLES, SnapshotStore

SUMMARY_COLUMNS = ("pipeline_id", "scan_id", "scan_timestamp", "items_tracked", "uncommitted", "violations",
                   "critical", "high", "promoted_while_dirty", "test_direct_edits", "prod_direct_edits",
                   "pending", "sync_rate", "action_required")


def snapshot_frames(frames: ScanFrames) -> dict[str, DataFrame]:
    """The four snapshot tables of a scan chain, before conformance."""
    return {"git_status": frames.git_status, "stage_items": frames.downstream,
            "deployments": frames.deployments, "assessment": frames.assessment}


def publish_scans(frames: ScanFrames, store: SnapshotStore, skip_empty: bool = True,
                  summaries: bool = False, quarantine: bool = False) -> None:
    """Write the four tables of the chain's scans into ``store`` and publish them.

    Parquet has no column widths, so every row is stored; columns with values
    wider than the relational target's are found during the write, listed by
    ``store.over_wide`` and refused later by the database export.  With
    ``quarantine`` the scans' unreadable documents are stored too.  With ``skip_empty`` a
    table that has no rows at all is not written, and readers keep the
    previous snapshot of it.  With ``summaries`` the run's summaries are stored
    with it, and replace those of earlier runs once its scans are published.
    """
    frames.materialize()
    tables = {}
    for name, df in snapshot_frames(frames).items():
        if skip_empty and df.isEmpty():
            continue
        tables[name] = df
    run = store.new_run()
    if quarantine:
        (G.quarantined_documents(G.checked_documents(frames.landed, frames.scans))
         .write.parquet(f"{store.root}/_quarantine/run={run}"))
    if summaries:
        write_summary_records(run_summary(frames.scans, frames.git_status, frames.assessment),
                              f"{store.root}/_summaries/run={run}")
    store.write_scans(frames.landed.with_document_counts(frames.scans), tables, run, measure_widths=True)


def run_summary(scans: DataFrame, git_status: DataFrame, assessment: DataFrame) -> DataFrame:
    """One summary row per scan: counts, sync rate (halves to even) and action flag."""
    g = git_status.groupBy("pipeline_id", "scan_id").agg(
        F.count(F.lit(1)).alias("items_tracked"),
        count_where(F.col("is_uncommitted")).alias("uncommitted"))
    sev = F.col("severity")
    a = assessment.groupBy("pipeline_id", "scan_id").agg(
        count_where(F.col("is_violation")).alias("violations"),
        count_where(sev == F.lit("CRITICAL")).alias("critical"),
        count_where(sev == F.lit("HIGH")).alias("high"),
        count_where(F.col("v2_promoted_while_dirty")).alias("promoted_while_dirty"),
        count_where(F.col("v4_direct_edit_test")).alias("test_direct_edits"),
        count_where(F.col("v4_direct_edit_prod")).alias("prod_direct_edits"),
        count_where(F.col("pending_promotion")).alias("pending"))
    j = (scans.select("pipeline_id", "scan_id", F.col("as_of").alias("scan_timestamp"))
         .join(g, ["pipeline_id", "scan_id"], "left").join(a, ["pipeline_id", "scan_id"], "left"))
    counts = ["items_tracked", "uncommitted", "violations", "critical", "high", "promoted_while_dirty",
              "test_direct_edits", "prod_direct_edits", "pending"]
    j = j.select("pipeline_id", "scan_id", "scan_timestamp",
                 *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    rate = F.when(F.col("items_tracked") > 0,
                  percent_rounded(F.col("items_tracked") - F.col("uncommitted"), F.col("items_tracked"),
                                  half_even=True)).otherwise(F.lit(0.0))
    return j.withColumn("sync_rate", rate).withColumn("action_required", F.col("prod_direct_edits") > 0)


def compliance_scan(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Landed responses in, four snapshot tables out, one run summary per pipeline back.

    The snapshots of each pipeline's newest complete scan are written and
    published together, with the scans' unreadable documents and the run
    summary as JSON records, which is also returned.
    """
    target = target or run_folder(spark, "compliance-scan")
    frames = ScanFrames.latest(spark, data_dir)
    publish_scans(frames, SnapshotStore(spark, target), summaries=True, quarantine=True)
    return run_summary(frames.scans, frames.git_status, frames.assessment).select(*SUMMARY_COLUMNS)


def write_summary_records(summary: DataFrame, folder: str) -> None:
    """Write each run summary as one JSON record (timestamps with microseconds, UTC)."""
    record = F.to_json(F.struct(*SUMMARY_COLUMNS), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    summary.select(record.alias("value")).write.mode("append").text(folder)


def snapshot_publish(spark: SparkSession, data_dir: str, target: str | None = None,
                     skip_empty: bool = True) -> DataFrame:
    """Write the four snapshot tables of the latest scans and count what reads back."""
    target = target or run_folder(spark, "snapshots")
    store = SnapshotStore(spark, target)
    publish_scans(ScanFrames.latest(spark, data_dir), store, skip_empty=skip_empty)
    counts = [store.read(t, keep_previous_when_empty=skip_empty).agg(F.count(F.lit(1)).alias("rows_read_back"))
              .select(F.lit(t).alias("table_name"), "rows_read_back") for t in SNAPSHOT_TABLES]
    return reduce(DataFrame.unionByName, counts)


def snapshot_conformance(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Columns of the four snapshot tables whose values overflow the persisted widths.

    Each table is projected onto its persisted columns and written under
    ``target``, over-wide rows apart from the others (``over_wide=true``), so
    that only rows that fit go on.  The report reads the over-wide rows alone.
    """
    target = target or run_folder(spark, "conformed-snapshots")
    too_wide = {}
    for name, df in snapshot_frames(ScanFrames.latest(spark, data_dir).materialize()).items():
        conformed = conform_snapshot(df, name)
        (conformed.withColumn("over_wide", overflow(conformed)).write.mode("overwrite").partitionBy("over_wide")
         .parquet(f"{target}/{name}"))
        stored = spark.read.schema(conformed.schema.add("over_wide", "boolean")).parquet(f"{target}/{name}")
        too_wide[name] = stored.where("over_wide")
    return overflow_report(too_wide)


VIEW_NAMES = ("violation_summary", "direct_edits", "pending_promotions", "git_health_summary",
              "violations_by_person", "deployments_with_status", "item_type_breakdown")


def views_from_snapshots(store: SnapshotStore) -> dict[str, DataFrame]:
    """The seven reporting views computed from the published snapshot tables.

    All tables come from the one scan that a pipeline has published last.
    """
    published = store.published().select("pipeline_id", "scan_id")
    assessment, git_status, deployments = (
        store.read(table, keep_previous_when_empty=False) for table in ("assessment", "git_status", "deployments"))
    return {
        "violation_summary": V.violation_summary(assessment),
        "direct_edits": V.direct_edits(assessment),
        "pending_promotions": V.pending_promotions(assessment),
        "git_health_summary": V.git_health_summary(published, git_status, assessment),
        "violations_by_person": V.violations_by_person(assessment),
        "deployments_with_status": V.deployments_with_status(deployments, assessment),
        "item_type_breakdown": V.item_type_breakdown(assessment),
    }


def refresh_views(spark: SparkSession, store: SnapshotStore, views_root: str) -> DataFrame:
    """Materialize all seven views of the current snapshot into a new version folder.

    The version becomes current only when its row is appended to
    ``<views_root>/_published`` after every view has been written, so readers
    always see the seven views of one snapshot together.
    """
    version = run_folder(spark, "views").rsplit("-", 1)[-1]
    folder = f"{views_root}/version={version}"
    for name, df in views_from_snapshots(store).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    counts = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("view_name"), "row_count") for name in VIEW_NAMES])
    (counts.withColumn("version", F.lit(version)).withColumn("published_at", F.current_timestamp())
     .write.mode("append").parquet(f"{views_root}/_published"))
    return counts


def reporting_views_refresh(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Refresh the seven views from the published snapshots, publishing them together.

    When ``target`` holds no published snapshot yet, the scan is run first
    to produce one.
    """
    target = target or run_folder(spark, "reporting")
    store = SnapshotStore(spark, target)
    if store.publish_log().isEmpty():
        publish_scans(ScanFrames.latest(spark, data_dir), store)
    return refresh_views(spark, store, f"{target}/_views")


def release_scorecard(spark: SparkSession, data_dir: str, target: str | None = None,
                      database: str = "default") -> DataFrame:
    """One line per deployment pipeline, by plain SQL over the seven reporting views.

    The views are refreshed and installed under their names in ``database`` first.
    """
    target = target or run_folder(spark, "reporting")
    reporting_views_refresh(spark, data_dir, target)
    install_views(spark, f"{target}/_views", database)
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(files("stagegate.plans").joinpath("release_scorecard.sql").read_text())
    finally:
        spark.catalog.setCurrentDatabase(before)
