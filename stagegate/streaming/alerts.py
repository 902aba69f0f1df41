"""Alerts: as scans land, report each item that has newly become critical, once.

Manifests are read as a file stream, in order of landing.  A complete scan is
examined unless a newer one of its pipeline arrived before it; an item is
reported when it is critical there and was not in the scan examined before.

A batch writes its critical items into a folder of its own and then appends its
scans, as one file, to the list of examined scans.  Only folders on that list
count.  A batch that is repeated after a failure therefore starts anew, and one
that is repeated after its end finds nothing left to examine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from stagegate.operators.scans import SCAN_COLUMNS
from stagegate.plans.frames import ScanFrames
from stagegate.session import checkpoint_root, materialize, run_folder, temporary_tables
from stagegate.sinks.snapshots import is_missing
from stagegate.sources.landed import SCAN_RUNS_DDL, LandedTables

EXAMINED_DDL = "pipeline_id string, scan_id bigint, as_of timestamp, run string"
CRITICAL_DDL = ("pipeline_id string, scan_id bigint, name_key string, as_of timestamp, item_display_name string, "
                "is_new boolean")


class AlertOutbox:
    """The critical items of all examined scans; the new ones among them are the alerts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    def examined(self) -> DataFrame:
        return self._read("examined", EXAMINED_DDL)

    def critical(self) -> DataFrame:
        """Critical items of every examined scan."""
        return self._read("critical", f"{CRITICAL_DDL}, run string").join(
            self.examined().select("scan_id", "run"), ["scan_id", "run"], "left_semi").drop("run")

    def alerts(self) -> DataFrame:
        """Every alert so far, for a notifier to read."""
        return self.critical().where("is_new").drop("is_new")

    def add(self, scans: DataFrame, critical: DataFrame) -> None:
        run = "r" + uuid.uuid4().hex
        critical.write.parquet(f"{self.root}/critical/run={run}")
        scans.select("pipeline_id", "scan_id", "as_of", F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(
            f"{self.root}/examined")


def scans_to_examine(manifests: DataFrame, examined: DataFrame) -> DataFrame:
    """Complete scans newer than all that arrived before them, with the one examined before each."""
    version = F.struct("as_of", "scan_id")
    last = examined.groupBy("pipeline_id").agg(F.max(version).alias("last"))
    arrived_before = (Window.partitionBy("pipeline_id").orderBy("landed_at", "scan_id")
                      .rowsBetween(Window.unboundedPreceding, -1))
    return (manifests.where("complete and as_of is not null").dropDuplicates(["scan_id"])
            .join(last, "pipeline_id", "left")
            .withColumn("before", F.greatest("last", F.max(version).over(arrived_before)))
            .where(F.col("before").isNull() | (version > F.col("before")))
            .select(*SCAN_COLUMNS, F.col("before.scan_id").alias("previous_scan_id")))


def newly_critical(scans: DataFrame, critical: DataFrame, earlier: DataFrame) -> DataFrame:
    """``critical`` items of ``scans``, marked as new where the previously examined scan lacks them."""
    key = ("scan_id", "name_key")
    known = critical.select(*key).union(earlier.select(*key)).select(
        F.col("scan_id").alias("previous_scan_id"), "name_key", F.lit(True).alias("known"))
    return (critical.join(scans.select("scan_id", "as_of", "previous_scan_id"), "scan_id")
            .join(known, ["previous_scan_id", "name_key"], "left")
            .select("pipeline_id", "scan_id", "name_key", "as_of", "item_display_name", F.col("known").isNull().alias("is_new")))


def make_batch_handler(landing: str, outbox: AlertOutbox, lookback_days: int = 30):
    """The foreachBatch function: examine the batch's scans and add their alerts to the outbox."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(outbox.spark):
            scans = materialize(scans_to_examine(batch, outbox.examined()), "scans-to-examine")
            if scans.isEmpty():
                return
            frames = ScanFrames(LandedTables.read(outbox.spark, landing), scans.drop("previous_scan_id"), lookback_days)
            critical = materialize(frames.assessment.where("severity = 'CRITICAL'").groupBy("pipeline_id", "scan_id", "name_key")
                                   .agg(F.min("item_display_name").alias("item_display_name")), "critical-items")
            outbox.add(scans, newly_critical(scans, critical, outbox.critical()))
    return handle


def start_alerts(spark: SparkSession, manifests: str, landing: str, target: str, checkpoint: str,
                 available_now: bool = True, lookback_days: int = 30) -> StreamingQuery:
    """Start the alert stream over the manifest files that the path or glob ``manifests`` names."""
    checkpoint_root(spark)
    writer = (spark.readStream.schema(SCAN_RUNS_DDL).parquet(manifests).writeStream
              .foreachBatch(make_batch_handler(landing, AlertOutbox(spark, target), lookback_days))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def critical_alerts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the alert stream over a landing area's manifests until caught up, and return the outbox."""
    target = target or run_folder(spark, "alerts")
    start_alerts(spark, f"{data_dir}/scan_runs[.]parquet", data_dir, target, f"{target}/_checkpoint").awaitTermination()
    return AlertOutbox(spark, target).alerts().select("pipeline_id", "scan_id", "name_key", "as_of", "item_display_name")
