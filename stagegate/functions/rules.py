"""Rule expressions: sync state, the four release rules, severity, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity labels, most severe first, and their sort order in reports.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW", "NONE")
SEVERITY_ORDER = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4}
# Rank used to compare severities (higher is worse).
SEVERITY_RANK = {"NONE": 0, "LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}


def _present(c: Column) -> Column:
    """A change field counts only when it is neither NULL nor ''."""
    return c.isNotNull() & (c != F.lit(""))


def sync_state(workspace_change: Column, remote_change: Column, conflict_type: Column) -> Column:
    """Version-control sync state of one changed Dev item (first match wins)."""
    conflict = conflict_type.isNotNull() & ~conflict_type.isin("", "None")
    ws, rc = _present(workspace_change), _present(remote_change)
    return (F.when(conflict, F.lit("Conflict"))
            .when(ws & ~rc, F.lit("Uncommitted"))
            .when(~ws & rc, F.lit("NotInWorkspace"))
            .when(ws & rc, F.lit("Conflict"))
            .otherwise(F.lit("Committed")))


def severity(v1: Column, v2: Column, v3: Column, v4_test: Column, v4_prod: Column) -> Column:
    """Severity of one assessed item.

    A direct edit in Prod is always CRITICAL.  Otherwise the score
    v1 + 2*v2 + v3 + 2*v4_test maps to HIGH (4+), MEDIUM (2-3), LOW (1), NONE (0).
    """
    def i(c: Column) -> Column:
        return c.cast("int")
    score = i(v1) + F.lit(2) * i(v2) + i(v3) + F.lit(2) * i(v4_test)
    return (F.when(v4_prod, F.lit("CRITICAL"))
            .when(score >= 4, F.lit("HIGH"))
            .when(score >= 2, F.lit("MEDIUM"))
            .when(score == 1, F.lit("LOW"))
            .otherwise(F.lit("NONE")))


def _lookup(c: Column, mapping: dict, default=None) -> Column:
    out = None
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)) if out is None else out.when(c == F.lit(key), F.lit(value))
    return out if default is None else out.otherwise(F.lit(default))


def severity_rank(sev: Column) -> Column:
    """0 for NONE up to 4 for CRITICAL; NULL for NULL."""
    return _lookup(sev, SEVERITY_RANK)


def severity_from_rank(rank: Column) -> Column:
    return _lookup(rank, {v: k for k, v in SEVERITY_RANK.items()})


def severity_order(sev: Column) -> Column:
    """Report sort order: CRITICAL 1, HIGH 2, MEDIUM 3, LOW 4, anything else 5."""
    return _lookup(sev, SEVERITY_ORDER, 5).cast("int")


def yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))


def drift_window(hours: Column) -> Column:
    """Label of the time between the last commit and a later modification."""
    return (F.when(hours.isNull(), F.lit("Unknown"))
            .when(hours < 1, F.lit("< 1 hour"))
            .when(hours < 4, F.lit("1 – 4 hours"))
            .when(hours < 24, F.lit("4 – 24 hours"))
            .when(hours < 72, F.lit("1 – 3 days"))
            .otherwise(F.lit("3+ days")))


def count_where(cond: Column) -> Column:
    """Rows satisfying ``cond``, 0 when none (NULL conditions count as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def count_where_or_null(cond: Column) -> Column:
    """Rows satisfying ``cond``, NULL when none: a blank dashboard count."""
    return F.sum(F.when(F.coalesce(cond, F.lit(False)), F.lit(1))).cast("bigint")


def percent_rounded(part: Column, whole: Column, half_even: bool = False) -> Column:
    """100 * part / whole to one decimal, computed exactly in decimal arithmetic."""
    ratio = (part.cast("decimal(20,0)") * F.lit(100)).cast("decimal(38,16)") / whole.cast("decimal(20,0)")
    rounded = F.bround(ratio, 1) if half_even else F.round(ratio, 1)
    return rounded.cast("double")
