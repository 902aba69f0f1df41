"""Column functions: name keys, mixed timestamps, hour boundaries, rounding, rules."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from stagegate.functions.names import item_type, name_key, space_trimmed_lower
from stagegate.functions.rules import percent_rounded, severity, sync_state
from stagegate.functions.times import hour_boundaries, json_time


def one(spark, expr, ddl="x string", value=None):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize("raw, key", [
    ("\tSales\n", "sales"), (None, ""), ("  Sales Summary v1.2 ", "sales summary v1.2"),
    ("　Résumé ", "résumé"), ("\x1cname\x1f", "name"), ("a​b", "a​b"), ("", "")])
def test_name_key(spark, raw, key):
    assert one(spark, name_key(F.col("x")), value=raw) == key


def test_item_type_and_space_trim(spark):
    assert one(spark, item_type(F.col("x")), value="SynapseNotebook") == "Notebook"
    assert one(spark, item_type(F.col("x")), value=None) == ""
    assert one(spark, space_trimmed_lower(F.col("x")), value="  Sales\t ") == "sales\t"


def as_utc(v):
    return None if v is None else v.replace(tzinfo=None)


@pytest.mark.parametrize("text, expected", [
    ('"2026-03-09T18:23:10+02:00"', dt.datetime(2026, 3, 9, 16, 23, 10)),
    ('"2026-03-09T18:23:10"', dt.datetime(2026, 3, 9, 18, 23, 10)),
    ('"2026-03-09T18:23:10.123Z"', dt.datetime(2026, 3, 9, 18, 23, 10, 123000)),
    ('"2026-04-08T17:01:17+08:30"', dt.datetime(2026, 4, 8, 8, 31, 17)),
    ('"20260309T182310Z"', dt.datetime(2026, 3, 9, 18, 23, 10)),
    ('"20260309T182310.5+0230"', dt.datetime(2026, 3, 9, 15, 53, 10, 500000)),
    ('"2026-03-09T18:23:10+02"', dt.datetime(2026, 3, 9, 16, 23, 10)),
    ('"2026-03-09"', dt.datetime(2026, 3, 9)),
    ('" 2026-03-09T18:23:10Z"', None), ('"20260309"', None),
    ("1741542190873", dt.datetime(2025, 3, 9, 17, 43, 10, 873000)),
    ("10000000000", dt.datetime(2286, 11, 20, 17, 46, 40)),
    ("0", dt.datetime(1970, 1, 1)),
    ("1741542190.5", dt.datetime(2025, 3, 9, 17, 43, 10, 500000)),
    ('""', None), ('"junk"', None), ('"pending"', None), ('"1741542190"', None), ('"2026"', None),
    ("null", None), (None, None),
])
def test_json_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x string").select(json_time(F.try_parse_json("x")).alias("r"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert as_utc(df.collect()[0]["r"]) == expected


def test_json_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([('"2026-03-09T18:23:10"',)], "x string").select(
            F.unix_micros(json_time(F.try_parse_json("x"))).alias("r"))
        assert df.collect()[0]["r"] == int(dt.datetime(2026, 3, 9, 18, 23, 10, tzinfo=dt.timezone.utc)
                                           .timestamp() * 1_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hour_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 10, 59), dt.datetime(2026, 1, 1, 11, 1)),
                                (dt.datetime(2026, 1, 1, 10, 1), dt.datetime(2026, 1, 1, 10, 59))], "a timestamp, b timestamp")
    assert [r[0] for r in df.select(hour_boundaries(F.col("a"), F.col("b"))).collect()] == [1, 0]


def test_rounding_half_up_and_half_even(spark):
    df = spark.createDataFrame([(1, 16), (23, 28), (0, 7)], "p long, w long")
    up = [r[0] for r in df.select(percent_rounded(F.col("p"), F.col("w"))).collect()]
    even = [r[0] for r in df.select(percent_rounded(F.col("p"), F.col("w"), half_even=True)).collect()]
    assert up == [6.3, 82.1, 0.0] and even == [6.2, 82.1, 0.0]


def test_sync_state_table(spark):
    cases = [("Modified", None, None, "Uncommitted"), (None, "Modified", "", "NotInWorkspace"),
             ("Added", "Modified", None, "Conflict"), ("", "", "None", "Committed"),
             (None, None, "Conflict", "Conflict"), ("Modified", None, "Conflict", "Conflict"),
             ("", None, "", "Committed")]
    df = spark.createDataFrame([c[:3] for c in cases], "w string, r string, c string")
    got = [r[0] for r in df.select(sync_state(F.col("w"), F.col("r"), F.col("c"))).collect()]
    assert got == [c[3] for c in cases]


def brute_severity(v1, v2, v3, v4t, v4p):
    if v4p:
        return "CRITICAL"
    score = v1 + 2 * v2 + v3 + 2 * v4t
    return "HIGH" if score >= 4 else "MEDIUM" if score >= 2 else "LOW" if score == 1 else "NONE"


def test_severity_truth_table(spark):
    combos = list(itertools.product([False, True], repeat=5))
    df = spark.createDataFrame(combos, "a boolean, b boolean, c boolean, d boolean, e boolean")
    got = [r[0] for r in df.select(severity(*[F.col(c) for c in "abcde"])).collect()]
    assert got == [brute_severity(*map(int, c)) for c in combos]
