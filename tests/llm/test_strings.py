"""Repeated byte strings against brute force, on texts made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from stagegate.llm import suffix_dedup


def brute(rows, length):
    seen, result = set(), {}
    for doc_id, text, _ in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            part = data[at:at + length]
            if part in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(part)
        spans = bytes(gone).replace(b"\1", b"x").replace(b"\0", b" ").split()
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[doc_id] = (len(data), sum(gone), len(spans), hashlib.sha256(kept).hexdigest())
    return result


def test_suffixes_in_order():
    """Merge-sorted suffixes against Python's own sort, with many long ties."""
    rng = np.random.default_rng(2)
    data = np.concatenate([rng.integers(97, 99, 400), np.full(150, 97), np.tile([97, 98, 99], 80)]).astype(np.uint8)
    begin = rng.permutation(len(data) - 40)
    mark = begin % 3
    expected = sorted(range(len(begin)), key=lambda i: (mark[i], data[begin[i]:begin[i] + 40].tobytes(), i))
    suffixes = suffix_dedup.SuffixOrder(data, begin, 40)
    assert suffixes.sort(mark).tolist() == expected
    assert suffixes.common(np.array([3]), np.array([3])).tolist() == [40]


@pytest.mark.parametrize("group_blocks", [suffix_dedup.GROUP_BLOCKS, 3])
def test_strings_equal_brute_force(spark, group_blocks):
    """Three blocks a task make most short strings too frequent for one task."""
    rng = random.Random(6)
    words = ["the", "of", "été", "re", "in", "that", "größe", "a"]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base, shared = text(400), [text(40), text(60), "ab" * 80]
    texts = [None, "", "short", "a" * 99, "a" * 100, "b" * 1000, "xy" * 700, base, base]
    for _ in range(30):
        at = rng.randrange(len(base))
        texts.append(base[:at] + rng.choice(["", "?", "zz"]) + base[at + rng.randint(0, 3):])
        texts.append(text(rng.randint(0, 50)) + rng.choice(shared) + text(rng.randint(0, 50)))
    rng.shuffle(texts)
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string, start string"), group_blocks=group_blocks).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got} == brute(rows, 100)


def test_texts_that_repeat_only_themselves(spark):
    """Periodic runs that no other text shares; copies of a string may overlap."""
    rng = random.Random(9)
    texts = ["a" * 300, "b" * 101, "c" * 611, "only" * 27, rng.randbytes(200).hex() + " ateson" * 20 + rng.randbytes(200).hex()]
    texts += [rng.randbytes(60).hex() + (rng.randbytes(period).hex() * 300)[:size] + rng.randbytes(60).hex()
              for period in (1, 5, 17, 34, 40) for size in (110, 160, 230, 290, 400)]
    rows = [(i, t, "") for i, t in enumerate(texts)]
    got = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string, start string")).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in got} == brute(rows, 100)
    assert {r["doc_id"]: r["n_removed"] for r in got}[0] == 299


def test_long_texts_in_pieces_and_odd_tables(spark, monkeypatch):
    data = random.Random(1).randbytes(5000).hex().encode()
    whole = list(suffix_dedup.blocks_of(data, 100))
    assert whole[0][0] == 0 and sum(n for _, n, _, _ in whole) == len(data) - 99
    monkeypatch.setattr(suffix_dedup, "PIECE", 700)
    pieces = list(suffix_dedup.blocks_of(data, 100))
    assert [s for s, *_ in pieces] == [0, *(s + n for s, n, *_ in pieces[:-1])]
    assert sum(n for _, n, _, _ in pieces) == len(data) - 99
    rows = [(None, "q" * 50 + "r" * 60, "x"), (1, "q" * 50 + "r" * 60, "x")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, start string")
    got = suffix_dedup.remove_repeated_strings(frame).collect()
    assert {r["doc_id"]: r["n_removed"] for r in got} == {None: 0, 1: 110}
    assert suffix_dedup.remove_repeated_strings(frame.limit(0)).count() == 0


def test_repeated_rows_count_once(spark):
    text = random.Random(3).randbytes(200).hex()
    rows = [(1, text), (1, text), (2, text[:150] + "?" + text[150:]), (2, text[:150] + "?" + text[150:])]
    got = suffix_dedup.remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(1, 0), (1, 0), (2, 400), (2, 400)]
