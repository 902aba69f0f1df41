"""Groups of nodes that links tie together, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagegate.session import materialize


def tied_groups(members: DataFrame) -> DataFrame:
    """(node, first): every node with the smallest node of its group.

    ``members`` (hub, node) says which nodes a hub ties together.  Every round
    passes the smallest known node from nodes to hubs and back, and then takes
    over what that node has found itself, so that long chains shrink quickly.
    Minima are combined before each shuffle and each round is stored: neither a
    hub of very many nodes nor a lost executor is a problem.
    """
    members = materialize(members.select("hub", "node").distinct(), "group-members")
    first = members.select("node", F.col("node").alias("first")).distinct()
    while True:
        by_hub = members.join(first, "node").groupBy("hub").agg(F.min("first").alias("first"))
        near = members.join(by_hub, "hub").groupBy("node").agg(F.min("first").alias("near"))
        ahead = near.select(F.col("node").alias("near"), F.col("near").alias("far"))
        found = near.join(ahead, "near").join(first, "node").select(
            "node", F.col("far").alias("first"), (F.col("far") != F.col("first")).alias("moved"))
        found = materialize(found, "group-firsts")
        first = found.drop("moved")
        if found.where("moved").isEmpty():
            return first
