"""Pipelines that call their Dev and Prod stages by other names."""

from stagegate.plans import scan


def test_aliased_stages_verify_items(spark, data_root):
    folder = str(data_root / "sf0.01")
    wrong = scan.stage_alias_false_alarms(spark, folder).count()
    exact = scan.assessment(spark, folder).where("v4_direct_edit_prod").count()
    aliased = scan.assessment(spark, folder, scan.STAGE_ALIASES).where("v4_direct_edit_prod").count()
    assert wrong > 0 and aliased < exact
    assert scan.stage_alias_false_alarms(spark, folder, {}).count() == 0
