"""Refresh on arrival: assess each newly complete scan as its manifest lands.

Manifests are read as a file stream.  Each micro-batch keeps, per pipeline,
the newest complete scan it contains; a scan is assessed and published only
if it is newer (by as_of, then scan_id) than what that pipeline already has
published.  Publishing goes through ``SnapshotStore``: the scan's four tables
are written into their own folders first and the publish-log row is appended
last, so a pipeline's readers never see a mix of two scans.

Restarts are safe: the stream's checkpoint records which manifest files were
processed, and re-running a batch rewrites the same scan folders with the
same rows and appends an equivalent publish-log row, leaving the published
state unchanged.  No state store is needed; the publish log is the state.

Documents may land after their scan's manifest.  A second stream follows the
document tables, of which it reads only scan ids.  The publish log says how
many documents a scan had; a published scan that has more by now is assessed
and published anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagegate.functions.rules import count_where
from stagegate.operators import scans as S
from stagegate.plans.frames import ScanFrames
from stagegate.plans.publish import publish_scans
from stagegate.session import checkpoint_root, materialize, run_folder, temporary_tables
from stagegate.sinks.snapshots import SnapshotStore
from stagegate.sources.landed import DOC_TABLES, SCAN_RUNS_DDL, LandedTables


def newer_than_published(candidates: DataFrame, store: SnapshotStore) -> DataFrame:
    """Candidate scans that are newer than their pipeline's published scan."""
    published = store.published().select("pipeline_id", F.col("as_of").alias("p_as_of"),
                                          F.col("scan_id").alias("p_scan_id"))
    j = candidates.join(published, "pipeline_id", "left")
    newer = F.struct("as_of", "scan_id") > F.struct(F.col("p_as_of").alias("as_of"),
                                                    F.col("p_scan_id").alias("scan_id"))
    return j.where(F.col("p_scan_id").isNull() | newer).drop("p_as_of", "p_scan_id")


def make_batch_handler(landing: str, store: SnapshotStore, lookback_days: int = 30):
    """The foreachBatch function: assess and publish the batch's newer complete scans.

    The landed tables are opened anew for every batch: an open table keeps the
    list of files it had, and would miss documents that landed later.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = S.latest_complete_scans(batch).drop("scans")
        with temporary_tables(store.spark):
            # Freeze the choice before publishing: the publish log changes below.
            scans = materialize(newer_than_published(newest, store), "arrival-scans")
            if scans.isEmpty():
                return
            frames = ScanFrames(LandedTables.read(store.spark, landing), scans, lookback_days)
            publish_scans(frames, store, skip_empty=False, summaries=True)
    return handle


def grown_since_published(scans: DataFrame, store: SnapshotStore) -> DataFrame:
    """Those of ``scans`` (with ``documents``) that had fewer documents when they were published last."""
    known = store.publish_log().groupBy("pipeline_id", "scan_id").agg(F.max("documents").alias("known"))
    return scans.join(known, ["pipeline_id", "scan_id"]).where("documents > known").drop("known", "documents")


def make_late_handler(landing: str, store: SnapshotStore, lookback_days: int = 30):
    """The foreachBatch function over newly landed documents: refresh the published scans they belong to."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(store.spark):
            landed = LandedTables.read(store.spark, landing)
            touched = (S.latest_complete_scans(landed.scan_runs).drop("scans")
                       .join(batch.select("scan_id").distinct(), "scan_id", "left_semi"))
            scans = materialize(grown_since_published(landed.with_document_counts(touched), store), "grown-scans")
            if not scans.isEmpty():
                publish_scans(ScanFrames(landed, scans, lookback_days), store, skip_empty=False, summaries=True)
    return handle


def start_late_documents(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         available_now: bool = True, lookback_days: int = 30) -> StreamingQuery:
    """Start the stream that assesses published scans anew when more of their documents land."""
    checkpoint_root(spark)
    writer = (spark.readStream.schema("scan_id bigint").parquet(f"{landing}/{{{','.join(DOC_TABLES)}}}.parquet").writeStream
              .foreachBatch(make_late_handler(landing, SnapshotStore(spark, target), lookback_days))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_refresh(spark: SparkSession, manifests: str, landing: str, target: str,
                  checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                  lookback_days: int = 30) -> StreamingQuery:
    """Start the refresh stream over the manifest files that the path or glob ``manifests`` names.

    ``landing`` is the folder of the landed tables, single files or folders alike.
    """
    checkpoint_root(spark)
    reader = spark.readStream.schema(SCAN_RUNS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(manifests).writeStream
              .foreachBatch(make_batch_handler(landing, SnapshotStore(spark, target), lookback_days))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def published_state(store: SnapshotStore) -> DataFrame:
    """Per pipeline: the published scan and its assessment row and violation counts."""
    published = store.published().select("pipeline_id", "scan_id", "as_of")
    counts = (store.read("assessment", keep_previous_when_empty=False)
              .groupBy("pipeline_id", "scan_id")
              .agg(F.count(F.lit(1)).alias("assessment_rows"), count_where(F.col("is_violation")).alias("violations")))
    j = published.join(counts, ["pipeline_id", "scan_id"], "left")
    return j.select("pipeline_id", "scan_id", "as_of",
                    F.coalesce("assessment_rows", F.lit(0)).cast("bigint").alias("assessment_rows"),
                    F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def scan_on_arrival(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the refresh stream over a landing area's manifests until caught up.

    Returns the published state once every manifest and document present has been processed.
    """
    target = target or run_folder(spark, "arrival")
    start_refresh(spark, f"{data_dir}/scan_runs[.]parquet", data_dir, target, f"{target}/_checkpoint").awaitTermination()
    start_late_documents(spark, data_dir, target, f"{target}/_late_checkpoint").awaitTermination()
    return published_state(SnapshotStore(spark, target))
