"""Empty sources and input partitioning must not break or change results."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from stagegate.operators import views as V
from stagegate.operators.scans import latest_complete_scans
from stagegate.plans.frames import ScanFrames
from stagegate.sources.landed import DOC_TABLES, LandedTables


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    return LandedTables.read(spark, small_dir)


@pytest.mark.parametrize("table", sorted(DOC_TABLES))
def test_each_source_may_be_empty(spark, landed, table):
    empty = dataclasses.replace(landed, **{table: landed.docs(table).limit(0)})
    frames = ScanFrames(empty, latest_complete_scans(empty.scan_runs))
    assessment = frames.assessment
    health = V.git_health_summary(frames.scans, frames.git_status, assessment).collect()
    assert len(health) == frames.scans.count()
    n = assessment.count()
    if table == "status_docs":
        assert assessment.where(F.col("git_sync_state") != "Unknown").count() == 0
        assert all(r["items_tracked"] == 0 and r["sync_rate"] is None for r in health)
    if table == "item_page_docs":
        assert assessment.where(F.col("v4_direct_edit_test") | F.col("v4_direct_edit_prod")).count() == 0
    assert n >= 0


def test_results_do_not_depend_on_partitioning(spark, landed):
    baseline = rows(ScanFrames(landed, latest_complete_scans(landed.scan_runs)).assessment)
    shuffled = dataclasses.replace(landed, **{
        t: landed.docs(t).repartition(5).orderBy(F.rand(11)) for t in DOC_TABLES})
    again = rows(ScanFrames(shuffled, latest_complete_scans(shuffled.scan_runs.repartition(3))).assessment)
    assert again == baseline


def test_a_cluster_needs_shared_storage():
    """Without a shared folder, executors would write where no other process can read."""
    from types import SimpleNamespace as Fake

    import pytest

    from stagegate.session import checkpoint_root

    nothing = Fake(get=lambda key, default: default)
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(Fake(conf=nothing, sparkContext=Fake(getConf=lambda: nothing, master=master)))
