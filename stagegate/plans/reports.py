"""Reporting-view jobs over each pipeline's latest scan: ``job(spark, data_dir)``.

The views are computed with ``now`` equal to each pipeline's scan time, so a
given snapshot always yields the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagegate.operators import views as V
from stagegate.plans.frames import ScanFrames


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating items with severity order, Yes/No rules and drift label."""
    return V.violation_summary(ScanFrames.latest(spark, data_dir).assessment)


def direct_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Test or Prod stage in which an item has no recorded promotion."""
    return V.direct_edits(ScanFrames.latest(spark, data_dir).assessment)


def pending_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed, non-violating items whose newest commit awaits promotion."""
    return V.pending_promotions(ScanFrames.latest(spark, data_dir).assessment)


def git_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pipeline: tracked items, sync rate and violation counts."""
    f = ScanFrames.latest(spark, data_dir)
    return V.git_health_summary(f.scans, f.git_status, f.assessment)


def violations_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per responsible person in Dev, Test and Prod branches."""
    return V.violations_by_person(ScanFrames.latest(spark, data_dir).assessment)


def deployments_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deployment step with its item's current severity and sync state."""
    f = ScanFrames.latest(spark, data_dir)
    return V.deployments_with_status(f.deployments, f.assessment)


def item_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating items per item type and severity."""
    return V.item_type_breakdown(ScanFrames.latest(spark, data_dir).assessment)
