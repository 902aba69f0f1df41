"""Dashboard jobs: ``job(spark, model_dir) -> DataFrame``.

``model_dir`` holds ``inventory.parquet`` and ``violations.parquet``; both
are loaded with their declared column types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagegate.operators import dashboard as D
from stagegate.operators import measures as M
from stagegate.operators.derive import listed_objects, violation_records
from stagegate.plans.frames import ScanFrames
from stagegate.session import materialize, run_folder
from stagegate.sources.model import INVENTORY_COLUMNS, read_model_tables

# Slicer selection used by the filtered headline cards when none is given.
DEFAULT_INVENTORY_FILTERS = {"workspace": ["Test", "Prod"], "object_type": ["Report", "SemanticModel"]}
DEFAULT_VIOLATION_FILTERS = {"violation_type": ["UNSYNCED", "UNCOMMITTED_PROMOTION"], "workspace": ["Dev", "Test"]}

DEFAULT_PAGE_FILTERS = {"has_violation": ["Yes"], "workspace": ["Test", "Prod"]}
VIOLATION_CHOICES = {"violation_type": ["ORPHANED_OBJECT", "UNSYNCED"], "workspace": ["Test"]}
INVENTORY_CHOICES = {"has_violation": ["Yes"], "workspace": ["Prod"]}
INVENTORY_SLICERS = ("triplet_name", "workspace", "object_type", "has_violation")
CONTEXT_GROUPINGS = {"inventory": ("workspace", "triplet_name"), "violations": ("triplet_name", "violation_type")}
DRILL_VIOLATION_FILTERS = {"workspace": ["Dev"]}
DRILL_INVENTORY_FILTERS = {"object_type": ["Report", "SemanticModel"]}


def inventory_flags(spark: SparkSession, model_dir: str) -> DataFrame:
    """Each inventory row marked Yes/No by whether a violation names it in its triplet."""
    inv, vio = read_model_tables(spark, model_dir)
    return D.inventory_flags(inv, vio)


def total_violations(spark: SparkSession, model_dir: str) -> DataFrame:
    """Violation records per violation triplet."""
    return D.total_violations(read_model_tables(spark, model_dir)[1])


def total_objects(spark: SparkSession, model_dir: str) -> DataFrame:
    """Inventory rows per triplet and workspace."""
    return D.total_objects(read_model_tables(spark, model_dir)[0])


def objects_in_dev(spark: SparkSession, model_dir: str) -> DataFrame:
    """Rows in Dev, backed by Git and fully synced, per triplet."""
    return D.objects_in_dev(read_model_tables(spark, model_dir)[0])


def critical_orphans(spark: SparkSession, model_dir: str) -> DataFrame:
    """Orphaned-object records in Test or Prod per triplet."""
    return D.critical_orphans(read_model_tables(spark, model_dir)[1])


def compliance_rate(spark: SparkSession, model_dir: str) -> DataFrame:
    """Share of inventory rows not offset by violation records, per inventory triplet."""
    return D.compliance_rate(*read_model_tables(spark, model_dir))


def workspace_compliance_rate(spark: SparkSession, model_dir: str) -> DataFrame:
    """Compliance rate per workspace, counting that workspace's violations of listed objects."""
    return D.workspace_compliance_rate(*read_model_tables(spark, model_dir))


def top_violation_type(spark: SparkSession, model_dir: str) -> DataFrame:
    """Most frequent violation type per violation triplet."""
    return D.top_violation_type(read_model_tables(spark, model_dir)[1])


def environment_coverage(spark: SparkSession, model_dir: str) -> DataFrame:
    """Test and Prod presence as a percentage of Dev presence, per triplet."""
    return D.environment_coverage(read_model_tables(spark, model_dir)[0])


def dashboard_refresh(spark: SparkSession, model_dir: str, target: str | None = None) -> DataFrame:
    """Refresh the model: typed load, write the flagged inventory table, return the cards.

    The flagged inventory is written to ``target`` (a fresh folder under the
    shared checkpoint root when not given) and the cards are computed from
    the written table, so the flag is derived once per refresh.
    """
    inv, vio = read_model_tables(spark, model_dir)
    target = target or run_folder(spark, "dashboard-model")
    D.inventory_flags(inv, vio).write.mode("overwrite").parquet(f"{target}/inventory")
    vio.write.mode("overwrite").parquet(f"{target}/violations")
    flagged = spark.read.parquet(f"{target}/inventory")
    violations = spark.read.parquet(f"{target}/violations")
    return D.headline_cards(flagged.drop("has_violation"), violations, flagged)


def violation_distribution(spark: SparkSession, model_dir: str) -> DataFrame:
    """Records per violation type with each type's share of all records."""
    return D.violation_distribution(read_model_tables(spark, model_dir)[1])


def violation_heatmap(spark: SparkSession, model_dir: str) -> DataFrame:
    """Records per triplet and violation type, banded by size."""
    return D.violation_heatmap(read_model_tables(spark, model_dir)[1])


def object_distribution(spark: SparkSession, model_dir: str) -> DataFrame:
    """Inventory rows by object type and workspace with all totals."""
    return D.object_distribution(read_model_tables(spark, model_dir)[0])


def slicer_values(spark: SparkSession, model_dir: str) -> DataFrame:
    """Distinct values offered by each violations slicer."""
    return D.slicer_values(read_model_tables(spark, model_dir)[1])


def violations_by_type(spark: SparkSession, model_dir: str) -> DataFrame:
    """Violation records per type, ranked largest first."""
    return D.violations_by_type(read_model_tables(spark, model_dir)[1])


def triplet_health(spark: SparkSession, model_dir: str) -> DataFrame:
    """Per violation triplet: records, most frequent type and compliance rate, ranked."""
    return D.triplet_health(*read_model_tables(spark, model_dir))


def violations_detail(spark: SparkSession, model_dir: str) -> DataFrame:
    """Distinct violations marked by Dev and Git presence."""
    inv, vio = read_model_tables(spark, model_dir)
    return D.violations_detail(inv, vio)


def inventory_detail(spark: SparkSession, model_dir: str) -> DataFrame:
    """Distinct inventory rows with their violation flag."""
    return D.inventory_detail(*read_model_tables(spark, model_dir))


def drill_through(spark: SparkSession, model_dir: str, violation_type: str = "ORPHANED_OBJECT") -> DataFrame:
    """Inventory rows of the objects of the selected violations (by default every orphan record)."""
    inv, vio = read_model_tables(spark, model_dir)
    return D.drill_through(inv, vio.where(F.col("violation_type") == F.lit(violation_type)))


def drill_through_page(spark: SparkSession, model_dir: str, violation_filters: dict[str, list] | None = None,
                       inventory_filters: dict[str, list] | None = None, selection: Column | None = None) -> DataFrame:
    """Inventory page of the objects of selected violations, under the filters that were active.

    By default Dev violations and reports and models; ``selection`` picks among
    the violations that pass, all of them when not given.
    """
    inv, vio = read_model_tables(spark, model_dir)
    return D.drill_through_page(
        D.apply_filters(inv, DRILL_INVENTORY_FILTERS if inventory_filters is None else inventory_filters),
        D.apply_filters(vio, DRILL_VIOLATION_FILTERS if violation_filters is None else violation_filters), selection)


def inventory_under_slicers(spark: SparkSession, model_dir: str,
                            selected: dict[str, list] | None = None) -> DataFrame:
    """Inventory cards under slicers (Test and Prod objects with violations by default)."""
    return D.inventory_under_slicers(*read_model_tables(spark, model_dir),
                                     DEFAULT_PAGE_FILTERS if selected is None else selected)


def filtered_kpis(spark: SparkSession, model_dir: str,
                  inventory_filters: dict[str, list] | None = None) -> DataFrame:
    """Headline cards under inventory slicers (Test/Prod reports and models by default)."""
    inv, vio = read_model_tables(spark, model_dir)
    return D.filtered_kpis(inv, vio, DEFAULT_INVENTORY_FILTERS if inventory_filters is None else inventory_filters)


def violations_under_slicers(spark: SparkSession, model_dir: str,
                             selected: dict[str, list] | None = None) -> DataFrame:
    """Cards and triplet table under violation slicers (avoidable types in Dev and Test by default)."""
    return D.violations_under_slicers(*read_model_tables(spark, model_dir),
                                      DEFAULT_VIOLATION_FILTERS if selected is None else selected)


def unmatched_violations(spark: SparkSession, model_dir: str) -> DataFrame:
    """Violation records naming no inventory object of their triplet."""
    return D.unmatched_violations(*read_model_tables(spark, model_dir))


def violation_presence(spark: SparkSession, model_dir: str) -> DataFrame:
    """Each violation record marked by Dev and Git presence of its object."""
    inv, vio = read_model_tables(spark, model_dir)
    return D.violation_presence(vio, inv)


def violation_flag(spark: SparkSession, model_dir: str) -> DataFrame:
    """Each inventory object's first violation type, or Clean."""
    return D.violation_flag(*read_model_tables(spark, model_dir))


def measures_by_context(spark: SparkSession, model_dir: str, inventory_selected: dict[str, list] | None = None,
                        violations_selected: dict[str, list] | None = None,
                        groupings: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Every measure over everything selected and per pair of group values of either table.

    By default reports and models, violations in Test and Prod, and the groups of
    the dashboard's charts.
    """
    inv, vio = read_model_tables(spark, model_dir)
    chosen = (
        {"object_type": ["Report", "SemanticModel"]} if inventory_selected is None else inventory_selected,
        {"workspace": ["Test", "Prod"]} if violations_selected is None else violations_selected)
    none = F.lit(None).cast("string")
    found = M.measures(inv, vio, *chosen).withColumns({"grouping": F.lit("all"), "value_1": none, "value_2": none})
    for table, by in (CONTEXT_GROUPINGS if groupings is None else groupings).items():
        found = found.unionByName(M.measures(inv, vio, *chosen, by, table).withColumn("grouping", F.lit(table)))
    return found.select("grouping", "value_1", "value_2", *M.MEASURES)


def slicer_choices(spark: SparkSession, model_dir: str, violations_selected: dict[str, list] | None = None,
                   inventory_selected: dict[str, list] | None = None) -> DataFrame:
    """The values that each page's slicers offer under the selections made in the page's other slicers."""
    inv, vio = read_model_tables(spark, model_dir)
    pages = {
        "violations": M.slicer_choices(
            vio, D.SLICER_COLUMNS, VIOLATION_CHOICES if violations_selected is None else violations_selected),
        "inventory": M.slicer_choices(D.inventory_flags(inv, vio), INVENTORY_SLICERS,
                                      INVENTORY_CHOICES if inventory_selected is None else inventory_selected),
    }
    first, second = (rows.select(F.lit(page).alias("page"), "*") for page, rows in pages.items())
    return first.unionByName(second)


def derive_dashboard_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build the model tables from each pipeline's latest scan and return the flagged inventory.

    The derived ``inventory`` and ``violations`` tables are written under
    ``target`` (a fresh folder under the shared checkpoint root by default),
    ready for the dashboard jobs above.
    """
    f = ScanFrames.latest(spark, data_dir)
    objects = materialize(
        listed_objects(f.scans, f.workspace_items, f.repository_keys, f.git_status, f.assessment), "listed-objects")
    target = target or run_folder(spark, "derived-model")
    objects.select(*INVENTORY_COLUMNS).write.mode("overwrite").parquet(f"{target}/inventory.parquet")
    violation_records(objects).write.mode("overwrite").parquet(f"{target}/violations.parquet")
    inv, vio = read_model_tables(spark, target)
    return D.inventory_flags(inv, vio)
