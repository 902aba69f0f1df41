"""Exact and near duplicates against brute force, on small texts made up for the tests."""

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from stagegate.llm import exact_dedup, simhash_dedup
from stagegate.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, source string, kept string"


def some_texts(seed: int = 5) -> list[tuple]:
    """Copies, near copies of one long text, odd texts and rows without a text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(300)]
    texts = [" ".join(base)] * 4 + ["", "", None, "one", "One", "one two\tthree", " \n", "é ß", "x " * 30_000]
    for _ in range(40):
        near = list(base)
        for _ in range(rng.randint(1, 6)):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    rng.shuffle(texts)
    return [(i * 3, text, "s", "clash") for i, text in enumerate(texts)]


def test_largest_id_of_equal_texts_is_kept(spark):
    rows = some_texts()
    got = {r["doc_id"]: r for r in exact_dedup.deduplicate(spark.createDataFrame(rows, SCHEMA)).collect()}
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    assert len(got) == len(rows)
    for text, ids in groups.items():
        for doc_id in ids:
            row = got[doc_id]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), doc_id == max(ids))
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_null_ids_and_empty_tables(spark):
    rows = [(None, "a", "s", "x"), (4, "a", "s", "x"), (None, "b", "s", "x"), (4, "a", "s", "x")]
    got = exact_dedup.deduplicate(spark.createDataFrame(rows, SCHEMA)).orderBy("text_sha256", "doc_id").collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["kept"]) for r in got) == [
        ("4", "4", 3, True), ("4", "4", 3, True), ("None", "4", 3, False), ("None", "None", 1, True)]
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.deduplicate(empty).count() == 0
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_filter_resizes_and_deletes():
    digests = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(9000)]
    small = exact_dedup.CuckooFilter(16)
    assert not all(small.insert(d) for d in digests)
    grown = exact_dedup.CuckooFilter.rebuilt(16, digests)
    assert all(grown.contains(d) for d in digests)
    for digest in digests[:5000]:
        grown.delete(digest)
    assert all(grown.contains(d) for d in digests[5000:])
    assert sum(grown.contains(d) for d in digests[:5000]) < 50


def test_index_takes_later_batches_and_deletions(spark):
    def digests(*rows):
        return exact_dedup.with_digests(spark.createDataFrame(list(rows), "doc_id bigint, text string"))

    index = exact_dedup.insert(None, digests((1, "a"), (2, "b"), (3, "a")), shards=2)
    index = exact_dedup.insert(index, digests((9, "b"), (5, "c")), shards=2)
    index = exact_dedup.delete(index, digests((0, "a"), (0, "unknown")), shards=2)
    live = {(r["keep_id"], r["copies"]) for r in exact_dedup.live_digests(index).collect()}
    assert live == {(9, 2), (5, 1)}


def brute_simhash(text, size=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        dict.fromkeys([9, 10, 11, 12, 13], " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(ids, linked):
    """The smallest reachable id of each id, by repeated relabelling."""
    label, changed = {i: i for i in ids}, True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("bits", [4, 5])
def test_near_duplicates_equal_brute_force(spark, bits):
    rows = some_texts(seed=bits)
    got = simhash_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), max_bits=bits).collect()
    marks = {doc_id: brute_simhash(text) for doc_id, text, *_ in rows}
    label = groups_of(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= bits)
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {
        (i, f"{marks[i]:016x}", label[i]) for i in marks}
    assert len(got) == len(rows) and len(set(label.values())) < len(rows) - 20


def test_wide_groups_of_fingerprints(spark):
    """Long chains and dense groups of fingerprints keep exactly their links."""
    rng = random.Random(3)
    marks = {rng.getrandbits(64) for _ in range(150)}
    for start in list(marks)[:6]:
        for _ in range(60):
            for _ in range(rng.randint(1, 4)):
                start ^= 1 << rng.randrange(64)
            marks.add(start)
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    got = simhash_dedup.mark_components(spark.createDataFrame([(m,) for m in signed], "mark bigint"))
    label = groups_of(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    want = {m: c for m, c in label.items() if list(label.values()).count(c) > 1}
    assert {r["mark"]: r["component"] for r in got.collect()} == want


def test_one_document_of_a_group_stays(spark):
    rows = some_texts()
    documents = spark.createDataFrame(rows, SCHEMA)
    left = simhash_dedup.keep_one_per_group(documents)
    groups = simhash_dedup.near_duplicates(documents).select("component_id").distinct()
    assert left.columns == documents.columns
    assert sorted(r[0] for r in left.select("doc_id").collect()) == sorted(r[0] for r in groups.collect())


def test_one_row_stays_where_ids_repeat_or_lack(spark):
    same, other = "some words " * 20, "quite another text of its own " * 9
    rows = [(7, same, "a", "x"), (7, same, "b", "y"), (None, same, "c", "z"), (9, same, "d", "z"),
            (None, other, "e", ""), (None, other, "f", ""), (7, "third text here", "g", ""), (None, None, "h", ""), (None, "", "i", "")]
    left = simhash_dedup.keep_one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in left) == sorted(
        [(7, same), (0, other), (7, "third text here"), (0, "")])


def test_components_of_a_long_path(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    got = connected_components(links.where("a <> 150")).collect()
    assert len(got) == 300 and all(r["component"] == (0 if r["node"] < 150 else 150) for r in got)
