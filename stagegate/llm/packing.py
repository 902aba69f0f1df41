"""Packing tokenized documents into training sequences of balanced cost.

A transformer spends time in proportion to a document's tokens and, for
attention, to their square.  Documents are therefore assigned by descending
length, each to the sequence of lowest cost so far that has room for it.  One
that fits nowhere is cut.  Documents longer than a sequence fill whole
sequences first.

Each task packs the documents that it reads, block by block, and passes what
does not fill a sequence on to its next block.  Only the tokens left at a
task's end, less than one sequence, are gathered and packed in a second step.
What remains there is cut into sequences whose lengths are powers of two, so
no sequence needs padding.

A null text counts as empty and, like every document, ends with the end token.
Rows that repeat a doc_id are packed one by one; an empty table gives no
sequences.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stagegate.session import materialize

SEQUENCE_TOKENS = 4096
#: Tokens at which a document's attention costs as much as the rest: 12 times the model's width.
EVEN_TOKENS = 12 * 1024
BLOCK_TOKENS = 1 << 21
GATHERED_TASKS = 512
CACHE_BYTES = 1 << 28
#: A word of lower-case Latin letters, with those from U+00DF to U+00FF, and the marks that may follow it.
LETTERS = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+)([.,;:!?]*)")
SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "ids binary, task int")
FIELDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()), ("task", pa.int32())])


class Piece(NamedTuple):
    """Some of a document's tokens; ``ids`` holds them as little-endian 32-bit numbers."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, tokens: int) -> tuple["Piece", "Piece"]:
        return (self._replace(ids=self.ids[:4 * tokens]),
                self._replace(ids=self.ids[4 * tokens:], start=self.start + tokens))


class WordEncoder:
    """Token ids of texts, for byte-level tokenizers that ignore case, split at white space and keep letters together.

    Each distinct word is encoded once and then looked up.  Words of Latin
    letters go straight to the tokenizer's model.  Special tokens written out in
    a text are ordinary text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(os.path.expandvars(path))
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {code: spell(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self.known: dict[bytes, bytes] = {b"": b""}
        self.held = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        words = [text.lower().split() for text in texts]  # of bytes: A-Z, and ASCII white space only
        if self.held > CACHE_BYTES:
            self.known, self.held = {b"": b""}, 0
        self._learn(set().union(*words) - self.known.keys())
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _encode(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch([w.decode() for w in words], add_special_tokens=False)
        return [array("I", f.ids).tobytes() for f in found]

    def _marks(self, word: bytes) -> bytes:
        if word not in self.known:
            self.known[word], = self._encode([word])
        return self.known[word]

    def _learn(self, new: set[bytes]) -> None:
        known, tokenize, spelling, other = self.known, self.model.tokenize, self.spelling, []
        for word in new:
            parts = LETTERS.fullmatch(word)
            if not parts:
                other.append(word)
                continue
            core, marks = parts.groups()
            ids = known.get(core)
            if ids is None:
                tokens = tokenize(core.decode().translate(spelling))
                ids = known[core] = array("I", [t.id for t in tokens]).tobytes()
            if marks:
                known[word] = ids + self._marks(marks)
        for word, found in zip(other, self._encode(other)):
            known[word] = found
        self.held += sum(map(len, new)) + 200 * len(new)


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that tasks share the words it knows."""
    return WordEncoder(path)


def fill(pieces: list[Piece], rooms: list[int], even: float = EVEN_TOKENS) -> list[list[Piece]]:
    """The pieces of each sequence; together they must fit into ``rooms``."""
    left, cost = np.array(rooms, np.int64), np.zeros(len(rooms))
    sequences: list[list[Piece]] = [[] for _ in rooms]
    for piece in sorted(pieces, key=lambda p: -len(p.ids)):
        while piece.ids:
            length = len(piece.ids) // 4
            fits = left >= length
            if fits.any():
                at, rest = int(np.where(fits, cost, np.inf).argmin()), piece._replace(ids=b"")
            else:
                at = int(left.argmax())
                length = int(left[at])
                piece, rest = piece.cut(length)
            sequences[at].append(piece)
            left[at] -= length
            cost[at] += even * length + length * length
            piece = rest
    return sequences


def _rows(sequences: list[list[Piece]], first_id: int | None, task: int = 0) -> pa.RecordBatch:
    """The pieces as rows; without ``first_id`` they belong to no sequence yet."""
    rows = []
    for number, pieces in enumerate(sequences):
        offset = 0
        for p in pieces:
            length = len(p.ids) // 4
            place = (None, None) if first_id is None else (first_id + number, offset)
            rows.append((p.doc_id, p.start, length, p.doc_tokens, *place, p.ids, task))
            offset += length
    return pa.RecordBatch.from_arrays(
        [pa.array(column, f.type) for column, f in zip(zip(*rows) if rows else [[]] * len(FIELDS), FIELDS)],
        schema=FIELDS)


def _pack_task(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, room: int,
               even: float) -> Iterator[pa.RecordBatch]:
    """Pack one task's documents; the last rows are its pieces without a sequence."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
    task = TaskContext.get().partitionId()
    next_id, waiting, tokens = task << 32, [], 0

    def pack() -> tuple[list[list[Piece]], list[Piece]]:
        *full, rest = fill(waiting, [room] * (tokens // room) + [tokens % room], even)
        return full, rest

    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part, whole = batch.slice(at, 500), []
            texts = [t or b"" for t in part.column(1).to_pylist()]
            for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                piece = Piece(doc_id, 0, ids + end, len(ids) // 4 + 1)
                while len(piece.ids) >= 4 * room:
                    first, piece = piece.cut(room)
                    whole.append([first])
                if piece.ids:
                    waiting.append(piece)
                    tokens += len(piece.ids) // 4
            if tokens >= BLOCK_TOKENS:
                full, waiting = pack()
                whole, tokens = whole + full, tokens % room
            if whole:
                yield _rows(whole, next_id)
                next_id += len(whole)
    full, waiting = pack()
    yield _rows(full, next_id)
    yield _rows([waiting], None, task)


def _powers(tokens: int) -> list[int]:
    """``tokens`` as a sum of different powers of two, largest first."""
    return [1 << bit for bit in reversed(range(tokens.bit_length())) if tokens >> bit & 1]


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS,
                   even_tokens: float = EVEN_TOKENS) -> DataFrame:
    """One row per piece of a document: its place in the document and in its sequence, and its token ids.

    ``tokenizer`` is the file of a tokenizer that splits at white space; environment
    variables in it are resolved where the documents are read.  Every
    document ends with ``end_id``.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_task(batches, tokenizer, end_id, sequence_tokens, even_tokens)

    def second(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["task", "place"])
        doc_ids = [None if missing else int(d) for d, missing in zip(rows["doc_id"], rows["no_id"])]
        pieces = [Piece(*p) for p in zip(doc_ids, rows["start"], rows["ids"], rows["doc_tokens"])]
        tokens = int(rows["length"].sum())
        rooms = [sequence_tokens] * (tokens // sequence_tokens) + _powers(tokens % sequence_tokens)
        packed = _rows(fill(pieces, rooms, even_tokens), (1 << 62) + (int(key[0]) << 32))
        return packed.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.col("text").cast("string").cast("binary").alias("text"))
    packed = materialize(texts.mapInArrow(first, SCHEMA), "packed-tokens")
    waiting = (packed.where("sequence_id is null")
               .withColumns({"gathered": F.floor(F.col("task") / GATHERED_TASKS), "no_id": F.col("doc_id").isNull(),
                             "place": F.monotonically_increasing_id()}))
    return (packed.where("sequence_id is not null")
            .unionByName(waiting.groupBy("gathered").applyInPandas(second, SCHEMA)).drop("task"))
