"""Data-quality diagnostics of landed scans and their derived tables.

These reports explain *why* an assessment looks the way it does: documents
that were unreadable or missing, stage names that can never verify an item,
actors the role lists cannot name, paths that escape commit matching, and
items whose names collide across types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagegate.functions.names import item_type, name_key, strip_space
from stagegate.functions.rules import count_where
from stagegate.sources import landed as L

STANDARD_STAGES = ("Dev", "Test", "Prod")


def failed_steps_in_successful_operations(steps: DataFrame) -> DataFrame:
    """Failed item steps inside succeeded operations (the rules count them as deployed)."""
    return steps.where((F.col("operation_status") == F.lit("Succeeded"))
                       & (F.col("item_deploy_status") == F.lit("Failed"))
                       & F.col("name_key").isNotNull() & (F.col("name_key") != F.lit(""))
                       ).select("pipeline_id", "operation_id", "target_stage", "item_display_name",
                                "name_key", "completed_at")


def unresolved_stage_operations(operations: DataFrame) -> DataFrame:
    """Operations per stage-name pair where a name is not exactly Dev, Test or Prod."""
    odd = ~F.col("source_stage").isin(*STANDARD_STAGES) | ~F.col("target_stage").isin(*STANDARD_STAGES)
    return (operations.where(odd).groupBy("pipeline_id", "source_stage", "target_stage")
            .agg(F.count_distinct("operation_id").alias("operations")))


def unresolved_actors(operations: DataFrame, users: DataFrame) -> DataFrame:
    """Deployment actors the role lists cannot resolve, with their operation counts."""
    known = users.select("scan_id", F.col("user_id").alias("actor_id"))
    actors = operations.where(F.col("actor_id").isNotNull() & (F.col("actor_id") != F.lit("")))
    return (actors.join(known, ["scan_id", "actor_id"], "left_anti")
            .groupBy("pipeline_id", "actor_id").agg(F.count_distinct("operation_id").alias("operations")))


# Short names of the document tables in the completeness report.
COMPLETENESS_COLUMNS = {
    "status_docs": "status", "item_page_docs": "item_pages", "role_docs": "roles",
    "stage_docs": "stages", "operation_docs": "operation_pages", "operation_detail_docs": "details",
    "commit_docs": "commit_pages", "commit_change_docs": "commit_changes",
}


def scan_completeness(landed: L.LandedTables) -> DataFrame:
    """Per manifest: how many documents of each kind landed under its scan id.

    The eight tables are stacked as (scan_id, kind) and counted in one
    pivoted aggregation, then attached to the manifests.
    """
    kinds = reduce(DataFrame.unionByName, [
        landed.docs(t).select("scan_id", F.lit(short).alias("kind")) for t, short in COMPLETENESS_COLUMNS.items()])
    counts = kinds.groupBy("scan_id").pivot("kind", list(COMPLETENESS_COLUMNS.values())).agg(F.count(F.lit(1)))
    j = landed.scan_runs.select("scan_id", "pipeline_id", "complete").join(counts, "scan_id", "left")
    return j.select("scan_id", "pipeline_id", "complete",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COMPLETENESS_COLUMNS.values()])


def name_key_collisions(git_status: DataFrame, downstream: DataFrame) -> DataFrame:
    """Name keys that items of different types share within a pipeline."""
    rows = (git_status.select("pipeline_id", "name_key", item_type(F.col("item_type")).alias("t"))
            .unionByName(downstream.select("pipeline_id", "name_key", item_type(F.col("item_type")).alias("t"))))
    return (rows.where(F.col("name_key") != F.lit("")).groupBy("pipeline_id", "name_key")
            .agg(F.count_distinct("t").alias("item_types"), F.count(F.lit(1)).alias("item_rows"))
            .where(F.col("item_types") >= 2))


def stage_name_anomalies(scans: DataFrame, stages: DataFrame) -> DataFrame:
    """Pipelines lacking a stage named exactly 'Test' or exactly 'Prod'."""
    per = stages.groupBy("scan_id").agg(
        F.bool_or(F.col("stage_name") == F.lit("Test")).alias("t"),
        F.bool_or(F.col("stage_name") == F.lit("Prod")).alias("p"),
        F.count(F.lit(1)).alias("n"))
    j = scans.select("pipeline_id", "scan_id").join(per, "scan_id", "left")
    out = j.select("pipeline_id", F.coalesce("t", F.lit(False)).alias("has_test"),
                   F.coalesce("p", F.lit(False)).alias("has_prod"),
                   F.coalesce("n", F.lit(0)).cast("bigint").alias("stages"))
    return out.where(~F.col("has_test") | ~F.col("has_prod"))


def commit_path_rejects(paths: DataFrame) -> DataFrame:
    """Changed paths naming no item ('no_segment') or the blank name ('blank_key')."""
    first = F.substring_index(F.get(F.col("segments"), 0), ".", 1)
    no_segment = F.coalesce(F.size("segments"), F.lit(0)) <= 0
    reason = (F.when(F.col("segments").isNull() | no_segment, F.lit("no_segment"))
              .when(strip_space(first) == F.lit(""), F.lit("blank_key")))
    return (paths.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("pipeline_id", "path", "reason")
            .agg(F.count(F.lit(1)).alias("paths"), F.count_distinct("commit_id").alias("commits")))


def ingest_stats(scans: DataFrame, git_status: DataFrame, downstream: DataFrame, steps: DataFrame,
                 last_commits: DataFrame, unverified: DataFrame) -> DataFrame:
    """Per pipeline: how much each source contributed to its latest scan."""
    parts = [
        git_status.groupBy("scan_id").agg(F.count(F.lit(1)).alias("dev_items"),
                                          count_where(F.col("is_uncommitted")).alias("dev_uncommitted")),
        downstream.groupBy("scan_id").agg(count_where(F.col("stage") == F.lit("Test")).alias("test_items"),
                                          count_where(F.col("stage") == F.lit("Prod")).alias("prod_items")),
        steps.groupBy("scan_id").agg(F.count_distinct("operation_id").alias("operations"),
                                     count_where(F.col("item_display_name").isNotNull()).alias("named_rows"),
                                     count_where(F.col("item_display_name").isNull()).alias("unnamed_rows")),
        last_commits.groupBy("scan_id").agg(F.count(F.lit(1)).alias("commit_keys")),
        unverified.groupBy("scan_id").agg(F.count(F.lit(1)).alias("unverified"),
                                          count_where(F.col("stage") == F.lit("Prod")).alias("unverified_critical")),
    ]
    j = scans.select("pipeline_id", "scan_id")
    for p in parts:
        j = j.join(p, "scan_id", "left")
    cols = ["dev_items", "dev_uncommitted", "test_items", "prod_items", "operations", "named_rows",
            "unnamed_rows", "commit_keys", "unverified", "unverified_critical"]
    return j.select("pipeline_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def checked_documents(landed: L.LandedTables, scans: DataFrame | None = None) -> DataFrame:
    """All documents as (table_name, scan_id, context, landed_at, digest, readable, body).

    Each body is read once, against its table's declared schema.  Only
    unreadable ones keep their body; the others are told apart by digest, so
    no later step moves them.  With ``scans``, only documents of those scans
    are examined.
    """
    frames = []
    for table, ctx in L.DOC_TABLES.items():
        docs = landed.docs(table)
        if scans is not None:
            docs = docs.join(scans.select("scan_id"), "scan_id")
        context = F.to_json(F.struct(*[c for c in ctx if c != "scan_id"]))
        frames.append(L.with_doc(docs, L.BODIES[table]).select(
            F.lit(table).alias("table_name"), "scan_id", context.alias("context"), "landed_at",
            F.sha2("body", 256).alias("digest"), F.col("is_readable").alias("readable"),
            F.when(~F.col("is_readable"), F.col("body")).alias("body")))
    return reduce(DataFrame.unionByName, frames)


def landing_validation(checked: DataFrame) -> DataFrame:
    """Per table and scan: documents, unreadable documents and repeated landings."""
    copies = (checked.groupBy("table_name", "scan_id", "context", "landed_at", "digest", "readable")
              .agg(F.count(F.lit(1)).alias("copies")))
    return (copies.groupBy("table_name", "scan_id")
            .agg(F.sum("copies").alias("documents"),
                 F.sum(F.when(~F.col("readable"), F.col("copies")).otherwise(F.lit(0))).alias("unreadable"),
                 F.sum(F.col("copies") - F.lit(1)).alias("repeats"))
            .select("table_name", "scan_id", *[F.col(c).cast("bigint") for c in ("documents", "unreadable", "repeats")]))


def quarantined_documents(checked: DataFrame) -> DataFrame:
    """Unreadable documents with their table name and request context."""
    return checked.where("not readable").select("table_name", "scan_id", "context", "landed_at", "body")


def approx_distinct_counts(landed: L.LandedTables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct operations, commits and deployed item names per pipeline.

    HyperLogLog++ sketches merge map-side, so even the largest pipeline is
    reduced to a fixed-size sketch before the shuffle.
    """
    ops = (L.readable(landed.operation_docs, L.Body("value", "struct<id: string>"))
           .select("pipeline_id", F.explode(L.elements(F.col("doc.items"))).alias("o"))
           .groupBy("pipeline_id").agg(F.approx_count_distinct("o.id", rsd).alias("operations")))
    # Each pipeline's repository, as named by its manifests; commit pages are
    # counted under every pipeline whose manifests name their repository.
    repos = (landed.scan_runs.select(F.col("pipeline_id").alias("run_pipeline_id"), "repo_name")
             .where(F.col("repo_name").isNotNull()).distinct())
    commits = (L.readable(landed.commit_docs, L.Body("value", "struct<commitId: string>")).join(repos, "repo_name")
               .select("run_pipeline_id",
                       F.explode(L.elements(F.col("doc.items"))).alias("c"))
               .groupBy(F.col("run_pipeline_id").alias("pipeline_id"))
               .agg(F.approx_count_distinct("c.commitId", rsd).alias("commits")))
    steps = (L.readable(landed.operation_detail_docs, L.DETAIL_BODY)
             .select("pipeline_id", F.explode(L.elements(F.col("doc.items"))).alias("s"))
             .select("pipeline_id", name_key(F.col("s.sourceAndTarget.sourceItemDisplayName")).alias("k"),
                     F.col("s.sourceAndTarget.sourceItemDisplayName").alias("raw"))
             .where(F.col("raw").isNotNull() & (F.col("k") != F.lit("")))
             .groupBy("pipeline_id").agg(F.approx_count_distinct("k", rsd).alias("item_names")))
    pipelines = landed.operation_docs.select("pipeline_id").distinct()
    j = pipelines.join(ops, "pipeline_id", "left").join(commits, "pipeline_id", "left").join(steps, "pipeline_id", "left")

    def num(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c)
    return j.select("pipeline_id", num("operations"), num("commits"), num("item_names"))
