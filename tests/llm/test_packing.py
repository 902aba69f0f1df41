"""Packed sequences hold every token once and need no padding; texts are made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stagegate.llm import packing

FILE = "$TOKENIZER_DIR/word_bpe_49k.json"
SCHEMA = "doc_id bigint, text string, task string, ids string"


def some_texts(seed, count):
    rng = random.Random(seed)
    odd = ["Ça va", "don't", "ΣΑΣ", "été", "́x", "日本語", "a b", "\x1c\x1d", "İ", "<|endoftext|>", "…", "x" * 300,
           "12,345.67", "\x0b", "\u0085", "'s", "ﬁ", "👩‍👩‍👧", "grüße,", "naïve÷", "façon.", "ÿ"]
    return ["".join(rng.choice(odd) if rng.random() < 0.1 else rng.choice(["the", "Cat", "runs", "'ll", "2026"])
                    + rng.choice([" ", " ", "\n", "\t ", ""]) for _ in range(rng.choice([3, 30, 300, 3000]))) for _ in range(count)]


def tokenizer():
    found = Tokenizer.from_file(os.path.expandvars(FILE))
    found.encode_special_tokens = True
    return found


def test_words_encode_like_whole_texts():
    texts, plain = some_texts(1, 60), tokenizer()
    got = packing.WordEncoder(FILE).encode([t.encode() for t in texts])
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def check(rows, texts, room):
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] > 0
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    plain = tokenizer()
    for doc_id, text in texts:
        pieces = sorted(documents.pop(doc_id), key=lambda r: r["start"])
        assert [p["start"] for p in pieces] == np.cumsum([0] + [p["length"] for p in pieces])[:-1].tolist()
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist() == want
        assert {p["doc_tokens"] for p in pieces} == {len(want)}
    assert not documents
    lengths = []
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        assert [p["offset"] for p in pieces] == np.cumsum([0] + [p["length"] for p in pieces])[:-1].tolist()
        lengths.append(sum(p["length"] for p in pieces))
    assert all(n == room or (n < room and n & (n - 1) == 0) for n in lengths)
    return lengths


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 20_000)
    texts = [*enumerate(some_texts(2, 300)), (1000, None), (1001, ""), (1002, "word " * 20_000), (None, "no id")]
    documents = spark.createDataFrame([(*t, "clash", "clash") for t in texts], SCHEMA).repartition(3)
    lengths = check(packing.pack_documents(documents, FILE, 2, 1024).collect(), texts, 1024)
    assert sum(n < 1024 for n in lengths) <= 10
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), FILE, 2).count() == 0


def test_repeated_rows_and_tiny_tables(spark):
    documents = spark.createDataFrame([(1, "same text", "", "")] * 5 + [(2, None, "", "")], SCHEMA)
    rows = packing.pack_documents(documents, FILE, 2, 64).collect()
    assert sum(r["length"] for r in rows if r["doc_id"] == 1) == 15 and sum(r["length"] for r in rows) == 16
    assert {sum(r["length"] for r in rows)} == {16} and len({r["sequence_id"] for r in rows}) == 1


def test_costs_are_balanced():
    """Long documents, whose attention costs most, are spread over the sequences."""
    pieces = [packing.Piece(i, 0, bytes(4 * n), n) for i, n in enumerate([600] * 8 + [40] * 84)]
    packed = packing.fill(pieces, [1020] * 8, 100)
    assert [sum(len(p.ids) == 2400 for p in s) for s in packed] == [1] * 8
    assert all(sum(len(p.ids) for p in s) == 4080 for s in packed)
