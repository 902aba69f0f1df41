"""Dashboard measures and visuals over the inventory and violation tables.

The model relates the two tables by object name only: a filter on the
inventory restricts violations to records whose ``object_name`` appears in
the filtered inventory, and violation filters never restrict the inventory.
Every measure aggregates each table on its own and joins the (small)
aggregates, so no count is ever taken across a many-to-many join.  Counts
over no rows are NULL (a blank card), not 0, unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagegate.functions.ranking import with_position
from stagegate.functions.rules import count_where, count_where_or_null
from stagegate.sources.model import INVENTORY_COLUMNS, VIOLATION_COLUMNS

VIOLATION_TYPES = ("ORPHANED_OBJECT", "UNCOMMITTED_PROMOTION", "UNSYNCED")
CHECK = "✓"
CROSS = "✗"


def rate(objects: Column, violations: Column) -> Column:
    """(objects - violations) / objects * 100, unrounded; NULL without objects."""
    v = F.coalesce(violations, F.lit(0))
    return F.when(objects > 0, (objects - v).cast("double") / objects.cast("double") * F.lit(100.0))


def orphan_in_downstream() -> Column:
    return ((F.col("violation_type") == F.lit("ORPHANED_OBJECT"))
            & F.col("workspace").isin("Test", "Prod"))


def _blank_if_zero(c: Column) -> Column:
    return F.when(c > 0, c)


# --------------------------------------------------------------------------
# Lookups between the two tables
# --------------------------------------------------------------------------

def violation_keys(violations: DataFrame) -> DataFrame:
    """Per (triplet, object): first violation type and number of records."""
    return (violations.where(F.col("triplet_name").isNotNull() & F.col("object_name").isNotNull())
            .groupBy("triplet_name", "object_name")
            .agg(F.min("violation_type").alias("first_violation_type"),
                 F.count(F.lit(1)).alias("violation_records")))


def inventory_presence(inventory: DataFrame) -> DataFrame:
    """Per (triplet, object): whether any inventory row is in Dev / in Git."""
    return (inventory.where(F.col("triplet_name").isNotNull() & F.col("object_name").isNotNull())
            .groupBy("triplet_name", "object_name")
            .agg(F.bool_or(F.coalesce("exists_in_dev", F.lit(False))).alias("any_dev"),
                 F.bool_or(F.coalesce("exists_in_git", F.lit(False))).alias("any_git")))


def inventory_flags(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Every inventory row with has_violation: 'Yes' when a violation names it in its triplet."""
    keys = violation_keys(violations).select("triplet_name", "object_name", F.lit(True).alias("_hit"))
    return (inventory.join(keys, ["triplet_name", "object_name"], "left")
            .select(*INVENTORY_COLUMNS,
                    F.when(F.col("_hit"), F.lit("Yes")).otherwise(F.lit("No")).alias("has_violation")))


def violation_presence(violations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every violation record marked by whether its object exists in Dev and in Git."""
    pres = inventory_presence(inventory)
    j = violations.join(pres, ["triplet_name", "object_name"], "left")
    return j.select(*VIOLATION_COLUMNS,
                    F.when(F.col("any_dev"), F.lit(CHECK)).otherwise(F.lit(CROSS)).alias("exists_in_dev_mark"),
                    F.when(F.col("any_git"), F.lit(CHECK)).otherwise(F.lit(CROSS)).alias("exists_in_git_mark"))


def violation_flag(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Per inventory object: its alphabetically first violation type, or 'Clean'."""
    objects = inventory.select("triplet_name", "object_name").distinct()
    j = objects.join(violation_keys(violations), ["triplet_name", "object_name"], "left")
    return j.select("triplet_name", "object_name",
                    F.coalesce("first_violation_type", F.lit("Clean")).alias("violation_flag"),
                    F.coalesce("violation_records", F.lit(0)).cast("bigint").alias("violation_records"))


def unmatched_violations(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Violation records naming no inventory object of their own triplet.

    ``name_elsewhere`` tells whether the exact name exists in another
    triplet's inventory (for an unmatched record, any inventory row with the
    name belongs to another triplet).
    """
    own = inventory.select("triplet_name", "object_name").distinct()
    names = inventory.select("object_name").distinct().withColumn("_elsewhere", F.lit(True))
    return (violations.join(own, ["triplet_name", "object_name"], "left_anti")
            .join(names, "object_name", "left")
            .select(*VIOLATION_COLUMNS, F.coalesce("_elsewhere", F.lit(False)).alias("name_elsewhere")))


def drill_through(inventory: DataFrame, selected: DataFrame) -> DataFrame:
    """Inventory rows of the objects (name and triplet) of the selected violations."""
    keys = selected.select("triplet_name", "object_name")
    return inventory.join(keys, ["triplet_name", "object_name"], "left_semi").select(*INVENTORY_COLUMNS)


def drill_through_page(inventory: DataFrame, violations: DataFrame, selection: Column | None = None) -> DataFrame:
    """Distinct inventory rows of the objects of selected violations, with what violates.

    Both tables come filtered.  Violation filters restrict the flag and the
    number of records, but no inventory rows beyond the selection.
    """
    chosen = F.lit(True) if selection is None else F.coalesce(selection, F.lit(False))
    objects = (violations.groupBy("triplet_name", "object_name")
               .agg(F.min("violation_type").alias("violation_flag"), F.count(F.lit(1)).alias("violation_records"),
                    F.bool_or(chosen).alias("chosen")).where("chosen"))
    return (inventory.select(*INVENTORY_COLUMNS).distinct().join(objects, ["triplet_name", "object_name"])
            .select(*INVENTORY_COLUMNS, "violation_flag", "violation_records"))


# --------------------------------------------------------------------------
# Measures
# --------------------------------------------------------------------------

def total_violations(violations: DataFrame) -> DataFrame:
    return violations.groupBy("triplet_name").agg(F.count(F.lit(1)).alias("total_violations"))


def total_objects(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("triplet_name", "workspace").agg(F.count(F.lit(1)).alias("total_objects"))


def objects_in_dev(inventory: DataFrame) -> DataFrame:
    """Rows in Dev, rows backed by Git and fully synced rows per triplet."""
    return inventory.groupBy("triplet_name").agg(*presence_counts())


def presence_counts() -> tuple[Column, ...]:
    fully = ((F.col("sync_state") == F.lit("Synced")) & F.col("exists_in_dev")
             & F.col("exists_in_test") & F.col("exists_in_prod"))
    return (count_where_or_null(F.col("exists_in_dev")).alias("in_dev"),
            count_where_or_null(F.col("exists_in_git")).alias("git_backed"),
            count_where_or_null(fully).alias("fully_synced"))


def critical_orphans(violations: DataFrame) -> DataFrame:
    return violations.groupBy("triplet_name").agg(
        count_where_or_null(orphan_in_downstream()).alias("critical_orphans"))


def compliance_rate(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Per inventory triplet: rows, violation records of its object names, and the rate.

    Violations are pre-counted per object name, then attached to the
    triplet's distinct object names, so each side is reduced before the join.
    """
    inv = inventory.where(F.col("triplet_name").isNotNull())
    objects = inv.groupBy("triplet_name").agg(F.count(F.lit(1)).alias("objects"))
    per_name = violations.groupBy("object_name").agg(F.count(F.lit(1)).alias("n"))
    names = inv.select("triplet_name", "object_name").distinct()
    counted = names.join(per_name, "object_name").groupBy("triplet_name").agg(F.sum("n").alias("violations"))
    j = objects.join(counted, "triplet_name", "left")
    v = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    return j.select("triplet_name", F.col("objects").cast("bigint"), v.alias("violations"),
                    rate(F.col("objects"), v).alias("compliance_rate"))


def workspace_compliance_rate(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Per inventory workspace: rate counting violations of that workspace and its listed objects."""
    inv = inventory.where(F.col("workspace").isNotNull())
    objects = inv.groupBy("workspace").agg(F.count(F.lit(1)).alias("objects"))
    names = inv.select("workspace", "object_name").distinct()
    per_name = violations.groupBy("workspace", "object_name").agg(F.count(F.lit(1)).alias("n"))
    counted = (per_name.join(names, ["workspace", "object_name"], "left_semi")
               .groupBy("workspace").agg(F.sum("n").alias("violations")))
    j = objects.join(counted, "workspace", "left")
    v = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    return j.select("workspace", F.col("objects").cast("bigint"), v.alias("violations"),
                    rate(F.col("objects"), v).alias("compliance_rate"))


def top_violation_type(violations: DataFrame) -> DataFrame:
    """Most frequent type per violation triplet; ties go to the alphabetically first."""
    per_type = (violations.where(F.col("violation_type").isNotNull())
                .groupBy("triplet_name", "violation_type").agg(F.count(F.lit(1)).alias("records")))
    best = F.min_by(F.struct("violation_type", "records"), F.struct(-F.col("records"), F.col("violation_type")))
    return (per_type.groupBy("triplet_name").agg(best.alias("b"))
            .select("triplet_name", F.col("b.violation_type").alias("top_violation_type"),
                    F.col("b.records").alias("records")))


def coverage(present: Column, in_dev: Column) -> Column:
    """Rows present as a percentage of the rows in Dev; NULL when either is none."""
    return F.when((present > 0) & (in_dev > 0), present.cast("double") / in_dev.cast("double") * F.lit(100.0))


def environment_coverage(inventory: DataFrame) -> DataFrame:
    """Test and Prod rows as a percentage of Dev rows, per triplet."""
    agg = inventory.groupBy("triplet_name").agg(
        count_where(F.col("exists_in_dev")).alias("dev"),
        count_where(F.col("exists_in_test")).alias("test"),
        count_where(F.col("exists_in_prod")).alias("prod"))
    return agg.select("triplet_name", "dev", "test", "prod",
                      coverage(F.col("test"), F.col("dev")).alias("test_coverage"),
                      coverage(F.col("prod"), F.col("dev")).alias("prod_coverage"))


def headline_cards(inventory: DataFrame, violations: DataFrame, flagged: DataFrame | None = None) -> DataFrame:
    """One row of headline cards over both whole tables.

    Each table is reduced to a single row first; the single rows are then
    combined, so the final cross join is between one-row relations only.
    """
    flagged = inventory_flags(inventory, violations) if flagged is None else flagged
    inv = flagged.agg(F.count(F.lit(1)).alias("n_obj"),
                      count_where_or_null(F.col("has_violation") == F.lit("Yes")).alias("objects_with_violation"))
    vio = violations.agg(F.count(F.lit(1)).alias("n_vio"),
                         count_where_or_null(orphan_in_downstream()).alias("critical_orphans"))
    per_type = (violations.where(F.col("violation_type").isNotNull())
                .groupBy("violation_type").agg(F.count(F.lit(1)).alias("records")))
    top = per_type.agg(F.min_by("violation_type", F.struct(-F.col("records"), F.col("violation_type")))
                       .alias("top_violation_type"))
    j = inv.crossJoin(vio).crossJoin(top)
    objects = _blank_if_zero(F.col("n_obj"))
    return j.select(objects.cast("bigint").alias("total_objects"),
                    _blank_if_zero(F.col("n_vio")).cast("bigint").alias("total_violations"),
                    "critical_orphans",
                    rate(objects, _blank_if_zero(F.col("n_vio"))).alias("compliance_rate"),
                    "top_violation_type", "objects_with_violation")


def filtered_kpis(inventory: DataFrame, violations: DataFrame,
                  inventory_filters: dict[str, list] | None = None) -> DataFrame:
    """Headline cards under inventory slicers that reach violations through object name.

    With nothing selected, every violation counts, also one that names no object.
    """
    inv, vio = apply_filters(inventory, inventory_filters), violations
    if any((inventory_filters or {}).values()):
        vio = violations.join(inv.select("object_name").distinct(), "object_name", "left_semi")
    a = inv.agg(count_where_or_null(F.lit(True)).alias("objects"))
    b = vio.agg(count_where_or_null(F.lit(True)).alias("violations"),
                count_where_or_null(orphan_in_downstream()).alias("critical_orphans"))
    j = a.crossJoin(b)
    return j.select("objects", "violations", "critical_orphans",
                    rate(F.col("objects"), F.col("violations")).alias("compliance_rate"))


def apply_filters(df: DataFrame, filters: dict[str, list] | None) -> DataFrame:
    """Slicer semantics: values of one column are ORed, columns are ANDed."""
    for column, values in (filters or {}).items():
        if values:
            df = df.where(F.col(column).isin(list(values)))
    return df


# --------------------------------------------------------------------------
# Visuals
# --------------------------------------------------------------------------

def violation_distribution(violations: DataFrame) -> DataFrame:
    """Records per violation type and each type's share of all records."""
    per_type = violations.groupBy("violation_type").agg(F.count(F.lit(1)).alias("records"))
    total = violations.agg(F.count(F.lit(1)).alias("_total"))
    return (per_type.crossJoin(total)
            .select("violation_type", "records",
                    (F.col("records").cast("double") / F.col("_total").cast("double") * F.lit(100.0))
                    .alias("share")))


def violation_heatmap(violations: DataFrame) -> DataFrame:
    """Records per triplet and known type; NULL for an empty cell; banded by size."""
    grid = (violations.where(F.col("triplet_name").isNotNull())
            .groupBy("triplet_name").pivot("violation_type", list(VIOLATION_TYPES))
            .agg(F.count(F.lit(1))))
    cols = [t.lower() for t in VIOLATION_TYPES]
    grid = grid.toDF("triplet_name", *cols)

    def band(c: str) -> Column:
        return (F.when(F.col(c).isNull(), F.lit("none")).when(F.col(c) <= 3, F.lit("1-3"))
                .otherwise(F.lit("4+")))
    return grid.select("triplet_name", *[F.col(c).cast("bigint").alias(c) for c in cols],
                       *[band(c).alias(f"{c}_band") for c in cols])


def object_distribution(inventory: DataFrame) -> DataFrame:
    """Rows by object type and workspace with row, column and grand totals."""
    cube = inventory.cube("object_type", "workspace").agg(
        F.grouping_id("object_type", "workspace").alias("_g"), F.count(F.lit(1)).alias("objects"))
    level = (F.when(F.col("_g") == 0, F.lit("cell")).when(F.col("_g") == 1, F.lit("type_total"))
             .when(F.col("_g") == 2, F.lit("workspace_total")).otherwise(F.lit("grand_total")))
    return cube.select(level.alias("level"), "object_type", "workspace", F.col("objects").cast("bigint"))


SLICER_COLUMNS = ("violation_type", "object_type", "triplet_name", "workspace")


def slicer_values(violations: DataFrame) -> DataFrame:
    """Distinct non-NULL values each violations slicer offers, in one pass."""
    pairs = F.array(*[F.struct(F.lit(c).alias("slicer"), F.col(c).alias("value")) for c in SLICER_COLUMNS])
    return (violations.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct())


def violations_by_type(violations: DataFrame) -> DataFrame:
    """Records per type, largest first, with a 1-based rank."""
    per_type = (violations.where(F.col("violation_type").isNotNull())
                .groupBy("violation_type").agg(F.count(F.lit(1)).alias("records")))
    ranked = with_position(per_type, F.col("records").desc(), F.col("violation_type").asc())
    return ranked.select("rank", "violation_type", "records").orderBy("rank")


def triplet_health(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Per violation triplet: records, top type and a rate against the whole inventory.

    Grouping by a violations column cannot filter the inventory, so every
    triplet's rate uses the total inventory row count.
    """
    vio = violations.where(F.col("triplet_name").isNotNull())
    records = vio.groupBy("triplet_name").agg(F.count(F.lit(1)).alias("records"))
    top = top_violation_type(vio).select("triplet_name", "top_violation_type")
    all_rows = inventory.agg(F.count(F.lit(1)).alias("_objects"))
    j = records.join(top, "triplet_name", "left").crossJoin(all_rows)
    j = j.select("triplet_name", "records", "top_violation_type",
                 rate(F.col("_objects"), F.col("records")).alias("compliance_rate"))
    ranked = with_position(j, F.col("records").desc(), F.col("triplet_name").asc())
    return ranked.select("rank", "triplet_name", "records", "top_violation_type", "compliance_rate").orderBy("rank")


def violations_detail(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Distinct violations marked by Dev and Git presence, sorted by triplet."""
    cols = ["triplet_name", "workspace", "object_name", "object_type", "violation_type", "sync_state"]
    distinct = violations.select(*cols).distinct()
    j = distinct.join(inventory_presence(inventory), ["triplet_name", "object_name"], "left")
    return (j.select(*cols,
                     F.when(F.col("any_dev"), F.lit(CHECK)).otherwise(F.lit(CROSS)).alias("in_dev"),
                     F.when(F.col("any_git"), F.lit(CHECK)).otherwise(F.lit(CROSS)).alias("in_git"))
            .orderBy("triplet_name"))


def inventory_detail(inventory: DataFrame, violations: DataFrame) -> DataFrame:
    """Distinct inventory rows with their violation flag, sorted by triplet."""
    distinct = inventory.select(*INVENTORY_COLUMNS).distinct()
    j = distinct.join(violation_keys(violations), ["triplet_name", "object_name"], "left")
    return (j.select(*INVENTORY_COLUMNS,
                     F.coalesce("first_violation_type", F.lit("Clean")).alias("violation_flag"))
            .orderBy("triplet_name"))


def violations_under_slicers(inventory: DataFrame, violations: DataFrame, selected: dict[str, list]) -> DataFrame:
    """Cards over all selected violation records, and one row per triplet that has some.

    Values selected for one column are alternatives; columns add up.  Critical
    orphans define violation type and workspace themselves and ignore what is
    selected there.  Inventory is never filtered from the violation side.
    """
    def chosen(columns: list[str]) -> Column:
        test = F.lit(True)
        for column in columns:
            test = test & F.coalesce(F.col(column).isin(selected[column]), F.lit(False))
        return test

    given = [c for c, values in selected.items() if values]
    elsewhere = [c for c in given if c not in ("violation_type", "workspace")]
    counts = violations.groupBy("triplet_name", "violation_type").agg(
        count_where(chosen(given)).alias("n"),
        count_where(orphan_in_downstream() & chosen(elsewhere)).alias("orphans"))
    top = F.min(F.when((F.col("n") > 0) & F.col("violation_type").isNotNull(),
                       F.struct((-F.col("n")).alias("less"), "violation_type")))
    cards = (F.nullif(F.sum("n"), F.lit(0)).alias("total_violations"),
             F.nullif(F.sum("orphans"), F.lit(0)).alias("critical_orphans"),
             top["violation_type"].alias("top_violation_type"))
    rows = (counts.agg(*cards).select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("triplet_name"), "*")
            .unionByName(counts.groupBy("triplet_name").agg(*cards).where("total_violations > 0")
                         .withColumn("level", F.lit("triplet"))))
    objects = inventory.agg(F.nullif(F.count(F.lit(1)), F.lit(0)).alias("total_objects"))
    return (rows.crossJoin(F.broadcast(objects))  # one row
            .withColumn("compliance_rate", rate(F.col("total_objects"), F.col("total_violations"))))


def inventory_under_slicers(inventory: DataFrame, violations: DataFrame, selected: dict[str, list]) -> DataFrame:
    """Cards over the selected inventory rows, and one row per triplet among them.

    ``has_violation`` may be selected like any inventory column; it is judged
    on the whole tables.  Selected rows reach violations through the object
    name, whatever the triplet; with nothing selected, every record counts.
    """
    rows = apply_filters(inventory_flags(inventory, violations), selected)
    cards = (count_where_or_null(F.lit(True)).alias("objects"), *presence_counts(),
             count_where(F.col("exists_in_test")).alias("test"), count_where(F.col("exists_in_prod")).alias("prod"))
    per_name = violations.groupBy("object_name").agg(F.count(F.lit(1)).alias("n"))
    records = F.sum("n").alias("violations")
    named = rows.select("object_name").distinct().join(per_name, "object_name") if any(selected.values()) else per_name
    whole = rows.agg(*cards).crossJoin(F.broadcast(named.agg(records)))  # one row each
    by_triplet = rows.groupBy("triplet_name").agg(*cards).join(
        rows.select("triplet_name", "object_name").distinct().join(per_name, "object_name")
        .groupBy("triplet_name").agg(records), "triplet_name", "left")
    both = (whole.withColumns({"level": F.lit("all"), "triplet_name": F.lit(None).cast("string")})
            .unionByName(by_triplet.withColumn("level", F.lit("triplet"))))
    return both.select("level", "triplet_name", "objects", "violations", "in_dev", "git_backed", "fully_synced",
                       coverage(F.col("test"), F.col("in_dev")).alias("test_coverage"),
                       coverage(F.col("prod"), F.col("in_dev")).alias("prod_coverage"))
