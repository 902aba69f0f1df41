"""Choosing which scans to assess."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of a scan set: the manifest fields every downstream job needs.
SCAN_COLUMNS = ("pipeline_id", "scan_id", "as_of", "triplet_name", "repo_name",
                "dev_workspace_id", "test_workspace_id", "prod_workspace_id")


def complete_scans(scan_runs: DataFrame) -> DataFrame:
    """Every manifest flagged complete with a known scan time."""
    return (scan_runs.where(F.coalesce(F.col("complete"), F.lit(False)) & F.col("as_of").isNotNull())
            .select(*SCAN_COLUMNS))


def latest_complete_scans(scan_runs: DataFrame) -> DataFrame:
    """Per pipeline, the complete scan with the greatest ``as_of`` (then ``scan_id``).

    Landing time plays no part: a scan whose manifest lands late still wins if
    it is newer, and an older scan landing later never replaces it.  ``scans``
    counts the pipeline's complete manifests.  One grouped aggregate with a
    map-side partial step, so a pipeline scanned very often is no hot spot.
    """
    complete = scan_runs.where(F.coalesce(F.col("complete"), F.lit(False)))
    ordering = F.when(F.col("as_of").isNotNull(), F.struct("as_of", "scan_id"))
    chosen = F.max_by(F.struct(*[c for c in SCAN_COLUMNS if c != "pipeline_id"]), ordering)
    return (complete.groupBy("pipeline_id")
            .agg(chosen.alias("s"), F.count(F.lit(1)).alias("scans"))
            .where(F.col("s").isNotNull())
            .select("pipeline_id", "s.scan_id", "s.as_of", "s.triplet_name", "s.repo_name",
                    "s.dev_workspace_id", "s.test_workspace_id", "s.prod_workspace_id",
                    F.col("scans").cast("bigint")))


def newest_two_complete_scans(scan_runs: DataFrame) -> DataFrame:
    """The newest and second-newest complete scan of every pipeline with two or more.

    Adds ``generation``: 1 for the newest, 2 for the one before it.  Built
    from two grouped aggregates rather than a window, so no pipeline's whole
    scan history has to sit in one task.
    """
    complete = complete_scans(scan_runs)
    latest = latest_complete_scans(scan_runs).select("scan_id")
    rest = complete.join(latest, "scan_id", "left_anti")
    second = latest_complete_scans(rest.withColumn("complete", F.lit(True))).select("scan_id")
    both = (latest.withColumn("generation", F.lit(1))
            .unionByName(second.withColumn("generation", F.lit(2))))
    with_two = second.join(complete.select("scan_id", "pipeline_id"), "scan_id").select("pipeline_id")
    return (complete.join(both, "scan_id").join(with_two, "pipeline_id", "left_semi")
            .select(*SCAN_COLUMNS, "generation"))
