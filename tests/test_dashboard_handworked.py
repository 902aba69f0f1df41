"""Hand-worked dashboard measures on tiny made-up model tables."""

from __future__ import annotations

import datetime as dt

from stagegate.operators import dashboard as D
from stagegate.sources.model import INVENTORY_DDL, VIOLATIONS_DDL

NOW = dt.datetime(2026, 3, 1)


def inv(spark, rows):
    full = [(t, w, ot, n, s, d, te, p, g, NOW) for (t, w, ot, n, s, d, te, p, g) in rows]
    return spark.createDataFrame(full, INVENTORY_DDL)


def vio(spark, rows):
    return spark.createDataFrame([(t, w, "Report", n, vt, "Unsynced", NOW) for (t, w, n, vt) in rows], VIOLATIONS_DDL)


def test_compliance_rate_can_go_negative(spark):
    i = inv(spark, [("T", "Dev", "Report", "a", "Synced", True, True, True, True),
                    ("T", "Test", "Report", "b", "Synced", True, True, True, True)])
    v = vio(spark, [("T", "Dev", "a", "UNSYNCED"), ("T", "Test", "a", "UNSYNCED"), ("X", "Dev", "b", "UNSYNCED")])
    r = D.compliance_rate(i, v).collect()[0]
    assert (r["objects"], r["violations"], r["compliance_rate"]) == (2, 3, -50.0)


def test_headline_cards_blank_without_rows(spark):
    cards = D.headline_cards(inv(spark, []), vio(spark, [])).collect()[0]
    assert cards["total_objects"] is None and cards["compliance_rate"] is None
    assert cards["total_violations"] is None and cards["top_violation_type"] is None


def test_top_type_tie_goes_to_alphabetically_first(spark):
    v = vio(spark, [("T", "Dev", "a", "UNSYNCED"), ("T", "Test", "b", "ORPHANED_OBJECT")])
    r = D.top_violation_type(v).collect()[0]
    assert (r["top_violation_type"], r["records"]) == ("ORPHANED_OBJECT", 1)


def test_environment_coverage_can_exceed_100(spark):
    i = inv(spark, [("T", "Dev", "Report", "a", "Synced", True, True, False, True),
                    ("T", "Test", "Report", "a", "Synced", True, True, False, True),
                    ("T", "Test", "Report", "b", "Synced", False, True, False, True)])
    r = D.environment_coverage(i).collect()[0]
    assert (r["dev"], r["test"], r["prod"], r["test_coverage"], r["prod_coverage"]) == (2, 3, 0, 150.0, None)


def test_filtered_kpis_reach_violations_by_name(spark):
    i = inv(spark, [("T", "Test", "Report", "a", "Synced", True, True, True, True),
                    ("T", "Dev", "Notebook", "b", "Synced", True, True, True, True)])
    v = vio(spark, [("U", "Prod", "a", "ORPHANED_OBJECT"), ("T", "Dev", "b", "UNSYNCED")])
    r = D.filtered_kpis(i, v, {"workspace": ["Test", "Prod"], "object_type": ["Report"]}).collect()[0]
    assert (r["objects"], r["violations"], r["critical_orphans"], r["compliance_rate"]) == (1, 1, 1, 0.0)


def test_ranked_reports_use_a_total_order(spark):
    import random
    random.seed(7)
    names = [f"t{i:03d}" for i in range(60)]
    rows = [(n, "Dev", n, random.choice(["UNSYNCED", "ORPHANED_OBJECT"])) for n in names for _ in range(random.randint(1, 4))]
    v = vio(spark, rows).repartition(7)
    got = [(r["rank"], r["triplet_name"]) for r in D.triplet_health(inv(spark, []), v).collect()]
    counts = {}
    for t, *_ in rows:
        counts[t] = counts.get(t, 0) + 1
    expected = sorted(counts, key=lambda t: (-counts[t], t))
    assert got == [(i + 1, t) for i, t in enumerate(expected)]
