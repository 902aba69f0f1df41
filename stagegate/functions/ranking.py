"""1-based row positions in a total order without a single-partition window.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Here rows are range-partitioned and sorted by the sort key instead, numbered
within their range, and stored once, so that every later use sees the same
ranges.  A tiny table of per-range row counts (one row per range, bounded by
the partition count, not by the data) supplies each range's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagegate.session import materialize

#: ``monotonically_increasing_id`` holds the partition above this bit and the row number below it.
RANGE_BIT = 33


def with_position(df: DataFrame, *order: Column, name: str = "rank", kind: str = "int") -> DataFrame:
    """Add ``name``: the 1-based position of each row when ordered by ``order``.

    ``order`` must be a total order (add tie-breakers) for the positions to
    be deterministic.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(ranged.withColumn("_place", F.monotonically_increasing_id()), "ranged-rows")
    spot = F.shiftright("_place", RANGE_BIT)
    sizes = stored.groupBy(spot.alias("_range")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    within = F.col("_place").bitwiseAND(F.lit((1 << RANGE_BIT) - 1)) + 1
    return (stored.withColumn("_range", spot).join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col("_offset") + within).cast(kind))
            .drop("_range", "_place", "_offset"))
