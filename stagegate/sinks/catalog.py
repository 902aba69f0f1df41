"""The reporting views under fixed names, for anyone who queries with SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def install_views(spark: SparkSession, views_root: str, database: str = "default") -> list[str]:
    """Point the views of ``database`` at the newest refresh under ``views_root``; returns their full names.

    Each view reads one stored table, so a query never runs the scan.  Views
    that exist are replaced; queries already planned keep the older refresh.
    """
    log = spark.read.parquet(f"{views_root}/_published")
    newest = log.groupBy("version").agg(F.max("published_at").alias("at")).agg(F.max_by("version", "at")).first()[0]
    names = [row["view_name"] for row in log.where(F.col("version") == newest).select("view_name").collect()]
    for name in names:
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS "
                  f"SELECT * FROM parquet.`{views_root}/version={newest}/{name}`")
    return [f"{database}.{name}" for name in sorted(names)]
