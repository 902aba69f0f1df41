"""Assessment history: every complete scan, not only the newest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagegate.functions.names import name_key
from stagegate.functions.rules import count_where, severity_from_rank, severity_rank
from stagegate.operators import scans as S
from stagegate.plans.frames import ScanFrames
from stagegate.session import materialize, run_folder, temporary_tables
from stagegate.sinks.snapshots import SnapshotStore
from stagegate.sources.landed import LandedTables


def scan_history(spark: SparkSession, data_dir: str, history: str | None = None,
                 reassess: bool = False) -> tuple[DataFrame, DataFrame]:
    """Every complete scan, and the assessment rows of all of them.

    The history store at ``history`` keeps each scan's assessment, so only
    scans that it does not hold yet are assessed.  With ``reassess`` all are;
    readers take each scan's newest run, so its rows are replaced, never
    duplicated.
    """
    frames = ScanFrames.every_complete(spark, data_dir)
    store = SnapshotStore(spark, history or run_folder(spark, "history"))
    with temporary_tables(spark):
        due = frames.scans if reassess else frames.scans.join(store.publish_log().select("scan_id"), "scan_id", "left_anti")
        due = materialize(due, "scans-to-assess")
        if not due.isEmpty():
            assessed = materialize(ScanFrames(frames.landed, due).assessment, "history-assessment")
            store.write_scans(due, {"assessment": assessed})
    rows = store.read_history("assessment").join(frames.scans.select("scan_id"), "scan_id", "left_semi")
    return frames.scans, rows.withColumn("name_key", name_key(F.col("item_display_name")))


def trend_counts(scans: DataFrame, history: DataFrame) -> DataFrame:
    """Per scan: assessment rows, violations and rows per severity (0 when none)."""
    sev = F.col("severity")
    counts = history.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("assessment_rows"),
        count_where(F.col("is_violation")).alias("violations"),
        count_where(sev == F.lit("CRITICAL")).alias("critical"),
        count_where(sev == F.lit("HIGH")).alias("high"),
        count_where(sev == F.lit("MEDIUM")).alias("medium"),
        count_where(sev == F.lit("LOW")).alias("low"))
    j = scans.select("pipeline_id", "scan_id", "as_of").join(counts, "scan_id", "left")
    cols = ["assessment_rows", "violations", "critical", "high", "medium", "low"]
    return j.select("pipeline_id", "scan_id", "as_of",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def compliance_trend(spark: SparkSession, data_dir: str, history: str | None = None,
                     reassess: bool = False) -> DataFrame:
    """Assess every complete scan from its own documents and trend its severity counts.

    Assessments are kept in ``history`` (see ``scan_history``); the trend is read from there.
    """
    return trend_counts(*scan_history(spark, data_dir, history, reassess))


def violation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose severity differs between each pipeline's two newest complete scans.

    Both scans are assessed in one job from their own documents and scan
    times.  Per name key each side takes its highest severity; the two sides
    are lined up with one grouped aggregate instead of a join.
    """
    landed = LandedTables.read(spark, data_dir)
    pair = S.newest_two_complete_scans(landed.scan_runs)
    frames = ScanFrames(landed, pair.drop("generation"))
    ranked = (frames.assessment.join(pair.select("scan_id", "generation"), "scan_id")
              .select("pipeline_id", "name_key", "generation", severity_rank(F.col("severity")).alias("r")))
    sides = ranked.groupBy("pipeline_id", "name_key").agg(
        F.max(F.when(F.col("generation") == 1, F.col("r"))).alias("new_rank"),
        F.max(F.when(F.col("generation") == 2, F.col("r"))).alias("old_rank"))
    changed = sides.where(~F.col("new_rank").eqNullSafe(F.col("old_rank")))
    old, new = severity_from_rank(F.col("old_rank")), severity_from_rank(F.col("new_rank"))
    quiet_old = F.col("old_rank").isNull() | (F.col("old_rank") == 0)
    quiet_new = F.col("new_rank").isNull() | (F.col("new_rank") == 0)
    change = (F.when(quiet_old & ~quiet_new, F.lit("new"))
              .when(quiet_new & ~quiet_old, F.lit("resolved"))
              .otherwise(F.lit("changed")))
    return changed.select("pipeline_id", "name_key", old.alias("old_severity"), new.alias("new_severity"),
                          change.alias("change"))


def item_severity_history(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Each item's worst severity in every complete scan of its pipeline.

    One row per (pipeline, scan, name key) present in that scan's
    assessment, with the scan time, the highest severity among the key's
    rows and whether any of them violates -- the series behind per-item
    trend charts and "violating since" questions.
    """
    scans, rows = scan_history(spark, data_dir, history)
    per_key = (rows.groupBy("pipeline_id", "scan_id", "name_key")
               .agg(F.max(severity_rank(F.col("severity"))).alias("r"),
                    F.bool_or("is_violation").alias("is_violation"),
                    F.count(F.lit(1)).alias("rows")))
    return (per_key.join(scans.select("scan_id", "as_of"), "scan_id")
            .select("pipeline_id", "scan_id", "as_of", "name_key", severity_from_rank(F.col("r")).alias("severity"),
                    "is_violation", F.col("rows").cast("bigint")))


def violation_age(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Since which scan, and over how many, each currently violating item has violated without a break.

    Complete scans of a pipeline are numbered from the latest back.  An item's
    violating scans belong to its present run as long as their numbers have no gap.
    """
    scans, rows = scan_history(spark, data_dir, history)
    latest_first = Window.partitionBy("pipeline_id").orderBy(F.desc("as_of"), F.desc("scan_id"))
    numbered = scans.select("scan_id", "as_of", F.row_number().over(latest_first).alias("age"))
    violating = (rows.groupBy("pipeline_id", "scan_id", "name_key")
                 .agg(F.max(severity_rank(F.col("severity"))).alias("r"), F.bool_or("is_violation").alias("violates"))
                 .where("violates").join(numbered, "scan_id"))
    by_item = Window.partitionBy("pipeline_id", "name_key").orderBy("age")
    return (violating.withColumn("turn", F.row_number().over(by_item)).where("turn = age")
            .groupBy("pipeline_id", "name_key")
            .agg(severity_from_rank(F.max(F.when(F.col("age") == 1, F.col("r")))).alias("severity"),
                 F.min("as_of").alias("violating_since"), F.count(F.lit(1)).alias("scans_in_run")))
