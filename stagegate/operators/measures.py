"""Every dashboard measure under any selections and any grouping, in one job.

A visual shows measures in a context: what its page's slicers select, and the
group that a row, bar or cell stands for.  A group's values act like further
selections.  Selections on the inventory reach violations through the object
name; selections on violations never restrict the inventory.  Two measures look
past some selections on violations: critical orphans define violation type and
workspace themselves, and the workspace compliance rate takes the workspaces of
the selected inventory.

Each table is reduced to one row per group and object name before the two
meet, so no count is taken across a many-to-many join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagegate.functions.rules import count_where, count_where_or_null
from stagegate.operators import dashboard as D

MEASURES = ("objects", "in_dev", "git_backed", "fully_synced", "test_coverage", "prod_coverage", "total_violations",
            "critical_orphans", "top_violation_type", "compliance_rate", "workspace_compliance_rate")


def _attach(rows: DataFrame, part: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``rows`` with the measures of ``part``, by the groups that both have; without any, ``part`` has one row."""
    shared = [g for g in groups if g in rows.columns and g in part.columns]
    if not shared:
        return rows.crossJoin(F.broadcast(part))  # one row
    part = part.withColumnsRenamed({g: f"_{g}" for g in shared})
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in shared]
    return rows.join(part, same, "left").drop(*(f"_{g}" for g in shared))


def measures(inventory: DataFrame, violations: DataFrame, inventory_selected: dict[str, list] | None = None,
             violations_selected: dict[str, list] | None = None, by: Sequence[str] = (),
             table: str = "inventory") -> DataFrame:
    """All measures, one row per group of the columns ``by`` of ``table``; one row in all without ``by``.

    Groups are those with a selected row in ``table`` and are returned as
    ``value_1``, ``value_2`` and so on.  ``has_violation`` may be selected and grouped by
    like an inventory column.  Counts over no rows are NULL, as on a blank card.
    """
    groups = {f"value_{i}": column for i, column in enumerate(by, 1)}
    own = groups if table == "inventory" else {}
    theirs = groups if table == "violations" else {}
    picked = (D.apply_filters(D.inventory_flags(inventory, violations), inventory_selected)
              .withColumns({g: F.col(c) for g, c in own.items()}))
    cards = picked.groupBy(*own).agg(
        count_where_or_null(F.lit(True)).alias("objects"), *D.presence_counts(),
        count_where(F.col("exists_in_test")).alias("test"), count_where(F.col("exists_in_prod")).alias("prod"))
    restricted = bool(own) or any((inventory_selected or {}).values())

    def records(beyond: tuple[str, ...]) -> DataFrame:
        """Selected violations per group, type and workspace, without the selections on the columns ``beyond``."""
        chosen = D.apply_filters(violations, {c: v for c, v in (violations_selected or {}).items() if c not in beyond})
        chosen = chosen.withColumns({g: F.col(c) for g, c in theirs.items() if c not in beyond})
        kept = [g for g, c in theirs.items() if c not in beyond]
        counted = chosen.groupBy("object_name", "workspace", "violation_type", *kept).agg(F.count(F.lit(1)).alias("n"))
        if restricted:
            counted = counted.join(picked.select("object_name", *own).distinct(), "object_name")
        return (counted.groupBy("workspace", "violation_type", *own, *kept).agg(F.sum("n").alias("n")))

    def groups_of(rows: DataFrame) -> list[str]:
        return [g for g in groups if g in rows.columns]

    selected = records(())
    per_type = selected.groupBy("violation_type", *groups_of(selected)).agg(F.sum("n").alias("n"))
    top = F.min(F.when(F.col("violation_type").isNotNull(), F.struct((-F.col("n")).alias("less"), "violation_type")))
    totals = per_type.groupBy(*groups_of(selected)).agg(
        F.sum("n").alias("total_violations"), top["violation_type"].alias("top_violation_type"))
    orphans = records(("workspace", "violation_type")).where(D.orphan_in_downstream())
    orphans = orphans.groupBy(*groups_of(orphans)).agg(F.sum("n").alias("critical_orphans"))
    listed = records(("workspace",)).withColumnRenamed("workspace", "_workspace")
    places = picked.select(F.col("workspace").alias("_workspace"), *own).distinct()
    same = [listed[c].eqNullSafe(places[c]) for c in places.columns]
    listed = listed.join(places, same, "left_semi")
    listed = listed.groupBy(*groups_of(listed)).agg(F.sum("n").alias("_in_workspaces"))

    rows = totals if theirs else cards
    for part in (cards if theirs else totals, orphans, listed):
        rows = _attach(rows, part, tuple(groups))
    return rows.withColumns({
        "test_coverage": D.coverage(F.col("test"), F.col("in_dev")),
        "prod_coverage": D.coverage(F.col("prod"), F.col("in_dev")),
        "compliance_rate": D.rate(F.col("objects"), F.col("total_violations")),
        "workspace_compliance_rate": D.rate(F.col("objects"), F.col("_in_workspaces")),
    }).select(*groups, *MEASURES)


def slicer_choices(rows: DataFrame, slicers: Sequence[str], selected: dict[str, list]) -> DataFrame:
    """slicer, value and selected: the values each slicer offers under the selections of the others.

    One pass: a row offers its value to a slicer when it passes all other
    slicers' selections.
    """
    def passes(column: str):
        values = selected.get(column)
        return F.coalesce(F.col(column).isin(list(values)), F.lit(False)) if values else F.lit(True)

    offers = []
    for slicer in slicers:
        others = F.lit(True)
        for column in slicers:
            others = others & passes(column) if column != slicer else others
        chosen = F.coalesce(F.col(slicer).isin(list(selected.get(slicer) or [])), F.lit(False))
        offers.append(F.struct(F.lit(slicer).alias("slicer"), F.when(others, F.col(slicer)).alias("value"),
                               chosen.alias("selected")))
    return rows.select(F.inline(F.array(*offers))).where("value is not null").distinct()
