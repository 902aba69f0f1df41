"""The dashboard model tables: object inventory and violation records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INVENTORY_DDL = ("triplet_name string, workspace string, object_type string, object_name string, "
                 "sync_state string, exists_in_dev boolean, exists_in_test boolean, "
                 "exists_in_prod boolean, exists_in_git boolean, last_modified timestamp")
VIOLATIONS_DDL = ("triplet_name string, workspace string, object_type string, object_name string, "
                  "violation_type string, sync_state string, detected_at timestamp")

INVENTORY_COLUMNS = tuple(c.split(" ")[0] for c in INVENTORY_DDL.split(", "))
VIOLATION_COLUMNS = tuple(c.split(" ")[0] for c in VIOLATIONS_DDL.split(", "))


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Project onto the declared columns, casting each to its declared type."""
    return df.select([F.col(c.split(" ")[0]).cast(c.split(" ")[1]).alias(c.split(" ")[0])
                      for c in ddl.split(", ")])


def read_model_tables(spark: SparkSession, model_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load ``inventory`` and ``violations`` with their declared column types."""
    base = model_dir.rstrip("/")
    inventory = conform(spark.read.parquet(f"{base}/inventory.parquet"), INVENTORY_DDL)
    violations = conform(spark.read.parquet(f"{base}/violations.parquet"), VIOLATIONS_DDL)
    return inventory, violations
