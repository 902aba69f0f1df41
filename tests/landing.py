"""Build small landing areas from Python values for hand-worked tests.

All ids, names, people and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

UTC = dt.timezone.utc
SCHEMAS = {
    "scan_runs": "scan_id bigint, pipeline_id string, triplet_name string, dev_workspace_id string, "
                 "test_workspace_id string, prod_workspace_id string, repo_name string, as_of timestamp, "
                 "landed_at timestamp, complete boolean",
    "stage_docs": "scan_id bigint, pipeline_id string, landed_at timestamp, body string",
    "role_docs": "scan_id bigint, workspace_id string, stage string, landed_at timestamp, body string",
    "status_docs": "scan_id bigint, workspace_id string, landed_at timestamp, body string",
    "item_page_docs": "scan_id bigint, workspace_id string, stage string, page int, landed_at timestamp, body string",
    "operation_docs": "scan_id bigint, pipeline_id string, page int, landed_at timestamp, body string",
    "operation_detail_docs": "scan_id bigint, pipeline_id string, operation_id string, landed_at timestamp, body string",
    "commit_docs": "scan_id bigint, repo_name string, page int, landed_at timestamp, body string",
    "commit_change_docs": "scan_id bigint, commit_id string, landed_at timestamp, body string",
}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def body(value) -> str:
    return json.dumps(value)


class Landing:
    """Collects rows per table and writes them as ``<dir>/<table>.parquet``."""

    def __init__(self):
        self.rows = {t: [] for t in SCHEMAS}

    def add(self, table: str, *row):
        self.rows[table].append(tuple(row))
        return self

    def write(self, spark: SparkSession, folder: str) -> str:
        for table, schema in SCHEMAS.items():
            spark.createDataFrame(self.rows[table], schema).coalesce(1).write.mode("overwrite").parquet(
                f"{folder}/{table}.parquet")
        return folder


def pipeline_scan(landing: Landing, scan_id: int, pipeline: str, as_of: dt.datetime, complete: bool = True,
                  stages=("Dev", "Test", "Prod")) -> dict:
    """Add a manifest, stage document and role lists for one scan; return its ids."""
    ids = {"pipeline": pipeline, "dev": f"{pipeline}-dev", "test": f"{pipeline}-test", "prod": f"{pipeline}-prod",
           "repo": f"{pipeline}-repo", "stage_ids": [f"{pipeline}-s{i}" for i in range(len(stages))]}
    landing.add("scan_runs", scan_id, pipeline, f"triplet {pipeline}", ids["dev"], ids["test"], ids["prod"],
                ids["repo"], as_of, as_of, complete)
    landing.add("stage_docs", scan_id, pipeline, as_of, body({
        "id": pipeline, "displayName": pipeline,
        "stages": [{"id": sid, "displayName": name, "order": i}
                   for i, (sid, name) in enumerate(zip(ids["stage_ids"], stages))]}))
    for stage, ws in (("Dev", ids["dev"]), ("Test", ids["test"]), ("Prod", ids["prod"])):
        landing.add("role_docs", scan_id, ws, stage, as_of, body({"value": [
            {"id": "r1", "role": "Admin", "principal": {"id": "user-1", "type": "User",
                                                        "userPrincipalName": "pat@example.test",
                                                        "displayName": "Pat"}}]}))
    return ids
