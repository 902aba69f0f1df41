"""The corpus pipeline stage by stage over small tables made up for the test."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, copies string"


def test_stages_take_effect_in_order(spark, scratch):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(900)]

    def text(n=80):
        return " ".join(rng.choice(words) for _ in range(n))

    base, leak = text(6000), text(14)
    good = [text() for _ in range(400)]
    junk = [" ".join(w + "%%%" for w in text().split()) for _ in range(150)]
    near = " ".join([*base.split()[:-1], "other"])
    texts = good + junk + [base, near, "opening words\n" + leak + " and more", "shared line of text\n" + good[0] + " x",
                           "shared line of text\n" + text(), None, ""]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "clash") for i, t in enumerate(texts)]
    labels = [(i, int(i < len(good)), 0) for i in range(len(good) + len(junk)) if i % 3]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for at, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, docs = docs, stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/stage-{at}")
        docs = spark.read.parquet(f"{scratch}/stage-{at}")
        if at < 4:
            assert docs.columns == before.columns
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    clean, first = set(range(len(good))), len(good) + len(junk)
    quality, lines, near_copies, leaks, mixed = kept.values()
    assert len(clean & set(quality)) >= 0.98 * len(good) and len(set(quality) & set(range(len(good), first))) <= 3
    assert not lines[first + 4].startswith("shared line") and lines[first + 3].startswith("shared line")
    assert clean & set(quality) <= set(lines)
    assert first in near_copies and first + 1 not in near_copies
    assert set(near_copies) - set(leaks) == {first + 2}
    assert set(mixed) <= set(leaks) and len(mixed) > 0.9 * len(leaks)
