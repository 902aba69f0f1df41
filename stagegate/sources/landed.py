"""Landed scan responses: manifests plus raw JSON documents with request context.

Every scan of a deployment pipeline lands one ``scan_runs`` manifest row and
the JSON documents it fetched, each with the context of its request (scan id,
workspace, page, operation or commit id).  This module reads those tables and
turns bodies into typed values:

* a body is *readable* when it is one complete JSON value of any size;
  unreadable bodies (NULL, truncated, or with text after the value) are set
  aside rather than failing a scan;
* bodies are parsed once with a declared schema, so a field that is missing or
  of an unexpected JSON type becomes NULL instead of an error; of a repeated
  object key the last value counts;
* time fields stay VARIANT so that JSON numbers (epoch values) and JSON
  strings (ISO 8601) can be told apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Document tables and the request-context columns that identify a document.
DOC_TABLES: dict[str, tuple[str, ...]] = {
    "status_docs": ("scan_id", "workspace_id"),
    "item_page_docs": ("scan_id", "workspace_id", "stage", "page"),
    "role_docs": ("scan_id", "workspace_id", "stage"),
    "stage_docs": ("scan_id", "pipeline_id"),
    "operation_docs": ("scan_id", "pipeline_id", "page"),
    "operation_detail_docs": ("scan_id", "pipeline_id", "operation_id"),
    "commit_docs": ("scan_id", "repo_name", "page"),
    "commit_change_docs": ("scan_id", "commit_id"),
}

SCAN_RUNS_DDL = ("scan_id bigint, pipeline_id string, triplet_name string, dev_workspace_id string, "
                 "test_workspace_id string, prod_workspace_id string, repo_name string, "
                 "as_of timestamp, landed_at timestamp, complete boolean")

@dataclass(frozen=True)
class Body:
    """The declared shape of a response: where its list is, the fields of the elements, and further fields."""

    path: str
    element: str
    fields: str = ""

    def schema(self, element: str) -> str:
        """The shape with elements of the given type."""
        outer, *inner = self.path.split(".")
        listed = f"struct<{inner[0]}: array<{element}>>" if inner else f"array<{element}>"
        return f"struct<{self.fields}{outer}: {listed}>"


STATUS_BODY = Body("changes", "struct<itemMetadata: struct<itemIdentifier: struct<objectId: string>, displayName: string, "
                              "itemType: string>, workspaceChange: string, remoteChange: string, conflictType: string>",
                   "workspaceHead: string, remoteCommitHash: string, ")
ITEMS_BODY = Body("value", "struct<id: string, displayName: string, type: string>")
ROLES_BODY = Body("value", "struct<role: string, principal: struct<id: string, type: string, userPrincipalName: string, "
                           "displayName: string>>")
STAGES_BODY = Body("stages", "struct<id: string, displayName: string>")
OPERATIONS_BODY = Body("value", "struct<id: string, type: string, status: string, executionStartTime: variant, "
                                "executionEndTime: variant, sourceStageId: string, targetStageId: string, "
                                "performedBy: struct<id: string>>")
DETAIL_BODY = Body("executionPlan.steps", "struct<status: string, preDeploymentDiffState: string, sourceAndTarget: "
                                          "struct<sourceItemId: string, sourceItemDisplayName: string, "
                                          "targetItemId: string, itemType: string>>", "status: string, ")
COMMITS_BODY = Body("value", "struct<commitId: string, author: struct<name: string, email: string, date: variant>, "
                             "comment: string>")
CHANGES_BODY = Body("changes", "struct<item: struct<path: string>, changeType: string>")
LISTING_BODY = Body("value", "struct<id: string, displayName: string, type: string, modifiedDateTime: variant, "
                             "modifiedBy: struct<id: string>>")
REPOSITORY_BODY = Body("value", "struct<path: string, metadata: struct<type: string, displayName: string>>")

BODIES = {
    "status_docs": STATUS_BODY, "item_page_docs": ITEMS_BODY, "role_docs": ROLES_BODY, "stage_docs": STAGES_BODY,
    "operation_docs": OPERATIONS_BODY, "operation_detail_docs": DETAIL_BODY, "commit_docs": COMMITS_BODY,
    "commit_change_docs": CHANGES_BODY,
}


def with_doc(df: DataFrame, shape: Body) -> DataFrame:
    """Adds ``is_readable`` and ``doc``, the declared fields of a readable body, with its list as ``items``.

    A parser stops after the first complete value.  The body is therefore read
    as the only element of a list that another field follows: text after its
    value, or a stray bracket, leaves that list or that field incomplete.

    One element of another type turns a whole list NULL.  Only then are the
    elements read one by one, and those that are no objects left out.
    """
    around = F.concat(F.lit('{"doc":['), F.col("body"), F.lit('],"end":0}'))
    read = df.withColumn("_read", F.from_json(around, f"doc array<{shape.schema(shape.element)}>, end int"))
    # a complete value that is no object, such as a number, gives no list of objects
    values = F.when(F.col("_read.doc").isNotNull(), F.size("_read.doc")).otherwise(
        F.size(F.from_json(around, "doc array<string>")["doc"]))
    texts = F.get(F.from_json(around, f"doc array<{shape.schema('string')}>")["doc"], F.lit(0))
    items = F.get("_read.doc", F.lit(0))
    for name in shape.path.split("."):
        texts, items = texts[name], items[name]
    one_by_one = F.transform(F.filter(texts, lambda e: e.startswith("{")), lambda e: F.from_json(
        F.concat(F.lit('{"e":'), e, F.lit("}")), f"e {shape.element}")["e"])
    further = [F.get("_read.doc", F.lit(0))[f.split(":")[0]].alias(f.split(":")[0])
               for f in shape.fields.split(", ") if f]
    return read.withColumns({
        "is_readable": F.coalesce(F.col("_read.end").isNotNull() & (values == 1), F.lit(False)),
        "doc": F.struct(*further, F.coalesce(items, one_by_one).alias("items")),
    }).withColumn("doc", F.when(F.col("is_readable"), F.col("doc"))).drop("_read")


def elements(values: Column) -> Column:
    """A document's list, ready to be exploded; a missing one has no elements.

    Spark infers a filter from exploding a plain column and pushes it below
    the join with the scans, where it would parse every document landed so far.
    It does not do so for an expression.
    """
    return F.coalesce(values, F.array())


def readable(df: DataFrame, shape: Body) -> DataFrame:
    """Documents whose body is one complete JSON value, with its declared fields in column ``doc``."""
    return with_doc(df, shape).where("is_readable").drop("is_readable")


def unreadable(df: DataFrame, shape: Body) -> DataFrame:
    """Documents set aside: NULL body or not one complete JSON value."""
    return with_doc(df, shape).where("not is_readable").drop("is_readable", "doc")


def distinct_documents(df: DataFrame, shape: Body) -> DataFrame:
    """Documents with ``doc`` instead of the body; documents landed twice as identical rows count once.

    The same response is sometimes landed twice within a scan; rows equal in
    every column are one document.  The same document landed by two scans
    differs in ``scan_id`` and stays twice.  Bodies are compared by digest, so
    only the declared fields move between executors.
    """
    read = with_doc(df, shape).withColumn("body", F.sha2("body", 256)).drop("is_readable")
    return read.dropDuplicates([c for c in read.columns if c != "doc"]).drop("body")


@dataclass(frozen=True)
class LandedTables:
    """The manifest and the eight document tables of a landing area.

    The full item listings are optional and opened only by jobs that need them.
    """

    scan_runs: DataFrame
    status_docs: DataFrame
    item_page_docs: DataFrame
    role_docs: DataFrame
    stage_docs: DataFrame
    operation_docs: DataFrame
    operation_detail_docs: DataFrame
    commit_docs: DataFrame
    commit_change_docs: DataFrame
    folder: str

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "LandedTables":
        """Read the landing area stored as ``<data_dir>/<table>.parquet``."""
        folder = data_dir.rstrip("/")

        def load(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder}/{name}.parquet")
        runs = load("scan_runs").select(
            [F.col(c.split(" ")[0]).cast(c.split(" ")[1]).alias(c.split(" ")[0])
             for c in SCAN_RUNS_DDL.split(", ")])
        return cls(scan_runs=runs, folder=folder, **{name: load(name) for name in DOC_TABLES})

    def docs(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_document_counts(self, scans: DataFrame) -> DataFrame:
        """``scans`` with ``documents``, how many have landed for each; no body is read."""
        landed = reduce(DataFrame.union, [
            self.docs(name).select("scan_id").join(scans.select("scan_id"), "scan_id", "left_semi") for name in DOC_TABLES])
        counts = landed.groupBy("scan_id").agg(F.count(F.lit(1)).alias("documents"))
        return scans.join(counts, "scan_id", "left").fillna(0, ["documents"])

    def listing(self, name: str) -> DataFrame:
        """``workspace_item_docs`` or ``repo_item_docs``."""
        return self.scan_runs.sparkSession.read.parquet(f"{self.folder}/{name}.parquet")
