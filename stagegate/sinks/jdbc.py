"""Replacing snapshot rows in a relational database while keeping table definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagegate.sinks.conform import COLUMN_WIDTHS, SNAPSHOT_SCHEMAS, conform_snapshot, split_overflow

_SQL_TYPES = {"string": "VARCHAR", "boolean": "BOOLEAN", "timestamp": "TIMESTAMP", "double": "DOUBLE PRECISION"}


def column_types(table: str) -> str:
    """Declared column types (with string widths) used when the target table is created."""
    parts = ["pipeline_id VARCHAR(128)", "scan_id BIGINT"]
    for name, dtype in SNAPSHOT_SCHEMAS[table]:
        if dtype == "string":
            parts.append(f"{name} VARCHAR({COLUMN_WIDTHS.get(name, 512)})")
        else:
            parts.append(f"{name} {_SQL_TYPES[dtype]}")
    return ", ".join(parts)


class SnapshotTooWide(ValueError):
    """A snapshot value exceeds its declared width, so the table's load is refused."""


def write_snapshot_jdbc(df: DataFrame, url: str, table: str, db_table: str | None = None,
                        properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Empty and reload ``db_table`` with the conformed ``table`` snapshot.

    The table is created with declared widths when absent; an existing table
    is truncated rather than dropped, so its definition (keys, grants,
    indexes) survives.  A value wider than its column fails the load before
    any row is written instead of being cut silently.  Rows are written by
    the executors in parallel batches; each partition commits on its own.
    """
    conformed = conform_snapshot(df, table)
    _, too_wide = split_overflow(conformed)
    if not too_wide.isEmpty():
        raise SnapshotTooWide(f"{table}: values exceed the declared column widths")
    options = {"url": url, "dbtable": db_table or table, "truncate": "true",
               "createTableColumnTypes": column_types(table), "batchsize": str(batch_size)}
    options.update(properties or {})
    conformed.select([F.col(c) for c in conformed.columns]).write.mode("overwrite").format("jdbc").options(
        **options).save()
