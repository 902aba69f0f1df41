"""The co-trained classifier on held-out documents; texts and labels are made up for the test."""

import random
from collections import Counter

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import functions as F

from stagegate.llm import quality_classifier

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, score string"
LABELS = "doc_id bigint, quality int, toxic int"


def some_documents(count=1500):
    rng = random.Random(4)
    words = [f"word{i}" for i in range(800)]
    documents, labels = [], []
    for doc_id in range(count):
        kind = rng.choice(["good", "good", "good", "junk", "toxic"])
        text = [rng.choice(words) for _ in range(rng.randint(40, 200))]
        if kind == "toxic":
            text[::15] = [rng.choice(["nastyone", "nastytwo", "nastythree"]) for _ in text[::15]]
        if kind == "junk":
            text = [w + "%%%" for w in text]
        documents.append((doc_id, " ".join(text), "bad" if kind == "junk" and rng.random() < 0.7 else "s", "en", 900, "clash"))
        labels.append((doc_id, int(kind != "junk"), int(kind == "toxic")))
    return documents, labels


def test_held_out_documents_are_judged_right(spark):
    documents, labels = some_documents()
    frame = spark.createDataFrame(documents, SCHEMA)
    known = spark.createDataFrame(labels[:700] + [(None, 1, 0), (3, None, None), (9999, 1, 0)], LABELS)
    truth = {d: q == 1 and t == 0 for d, q, t in labels[700:]}
    got = {r["doc_id"]: r for r in quality_classifier.score_documents(frame, known).collect()}
    assert len(got) == len(documents)
    right = sum(got[d]["kept"] == good for d, good in truth.items())
    assert right >= 0.97 * len(truth)
    kept = quality_classifier.good_documents(frame, known)
    assert kept.columns == frame.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, r in got.items() if r["kept"]}


def test_odd_rows_and_missing_labels(spark):
    rows = [(None, None, None, None, None, None), (1, "", "s", "en", 0, "x"), (1, "a " * 200_000, "s", "en", 5, "x")]
    frame = spark.createDataFrame(rows, SCHEMA)
    nothing = spark.createDataFrame([], LABELS)
    got = quality_classifier.score_documents(frame, nothing).collect()
    assert [r["score"] for r in got] == [0.5] * 3 and all(r["kept"] for r in got)
    documents, labels = some_documents(300)
    known = spark.createDataFrame(labels, LABELS)
    assert quality_classifier.score_documents(
        frame.union(spark.createDataFrame(documents, SCHEMA)), known).where(F.col("score").isNull()).count() == 0
    assert quality_classifier.good_documents(frame.limit(0), known).count() == 0
    assert quality_classifier.score_documents(frame.select("doc_id", "text"), nothing).count() == 3


def test_all_tasks_draw_the_sample(spark, tmp_path):
    """Every stage that reads the documents does so with a task for each of their partitions."""
    rows, labels = some_documents(300)

    def read(batches):
        task = TaskContext.get()
        (tmp_path / f"{task.stageId()}-{task.partitionId()}").touch()
        for batch in batches:
            yield pd.DataFrame([rows[i] for i in batch["id"]], columns=[c.split()[0] for c in SCHEMA.split(", ")])

    documents = spark.range(0, len(rows), 1, 4).mapInPandas(read, SCHEMA)
    assert quality_classifier.fit(documents, spark.createDataFrame(labels, LABELS))
    tasks = Counter(p.name.split("-")[0] for p in tmp_path.iterdir())
    assert len(tasks) >= 2 and set(tasks.values()) == {4}


def test_equal_texts_with_other_labels_fit_the_same_in_any_order(spark):
    documents, labels = some_documents(300)
    documents += [(d + 1000, t, "other", "en", 7, "x") for d, t, *_ in documents]
    labels += [(d + 1000, 1 - q, 0) for d, q, _ in labels[:40]]
    known = spark.createDataFrame(labels, LABELS)
    one, other = (quality_classifier.fit(spark.createDataFrame(rows, SCHEMA), known) for rows in (documents, documents[::-1]))
    assert one == other
