"""Reading response bodies; the documents are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from stagegate.sources import landed as L

SHAPE = L.Body("value", "struct<id: string, at: variant>", "head: string, ")
BODIES = [
    ('{"value": [{"id": "a"}], "head": "h"}', ["a"], True),
    ('{"value": [{"id": "a"}, {"id": ', None, False),
    ('{"value": [{"id": "a"}]} xyz', None, False),
    ('{"value": [{"id": "a"}]},{"value": []}', None, False),
    ('{"value": [{"id": "a"}], "value": [{"id": "b"}]}', ["b"], True),
    ('{"value": [{"id": {"x": 1}, "at": null}, {"id": 5}]}', ['{"x":1}', "5"], True),
    ('{"value": [{"id": "a"}, 7, "x", null, [{"id": "b"}], {"id": "c"}]}', ["a", "c"], True),
    ('{"value": [{"id": "a"}]}}', None, False),
    ('{"value": [{"id": "a"}]}]', None, False),
    ('7', None, True), ('1, 2', None, False),
    ('{"value": "text"}', None, True), ("{}", None, True), ("[1]", None, True), ("", None, False), (None, None, False),
]


@pytest.mark.parametrize("duplicates", ["true", "false"])
def test_bodies(spark, duplicates):
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, duplicates)
    try:
        rows = L.with_doc(spark.createDataFrame([(b,) for b, _, _ in BODIES], "body string"), SHAPE).select(
            F.col("doc.items.id").alias("ids"), F.col("is_readable").alias("complete"))
        assert [(r["ids"], r["complete"]) for r in rows.collect()] == [(ids, ok) for _, ids, ok in BODIES]
    finally:
        spark.conf.set(name, before)


def test_one_odd_step_costs_only_itself(spark):
    bodies = ['{"executionPlan": {"steps": [{"status": "Failed"}, 3]}}', '{"executionPlan": 3}', '{"status": "x"}']
    rows = L.with_doc(spark.createDataFrame([(b,) for b in bodies], "body string"), L.DETAIL_BODY)
    assert [r[0] for r in rows.select("doc.items.status").collect()] == [["Failed"], None, None]


def test_repeated_landings_move_no_bodies(spark):
    rows = spark.createDataFrame([(1, '{"value": [{"id": "a"}]}')] * 2 + [(1, '{"value": [{"id": "a"}], "other": 1}'), (2, None)],
                                 "scan_id bigint, body string")
    found = L.distinct_documents(rows, SHAPE)
    assert found.groupBy("scan_id").count().orderBy("scan_id").collect() == [(1, 2), (2, 1)]
    exchanged = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[1].split("\n")[0]
    assert "sha2" not in exchanged and "doc" in exchanged
