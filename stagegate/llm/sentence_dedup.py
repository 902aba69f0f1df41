"""Removal of repeated passages by sliding spans of consecutive sentences.

A span counts when it has ``span`` sentences and ``few_words`` words, or
``many_words`` words, which a long sentence may have alone.  The shortest such
spans from every sentence on, and up to every sentence, are hashed to 128 bits
and matched over all documents.  The first copy of a span stays (smallest doc_id, then first place);
sentences that any later copy covers are removed.  Together these
spans cover every longer one, so a repeated passage is found from its first
sentence to its last, whatever surrounds it.

Sentences end at ``.``, ``!`` or ``?`` before white space, and at line ends;
what stays keeps its exact text.  Null and empty texts have no sentences and
stay as they are.  Rows that repeat both a doc_id and its text count as one
document and share its result.  A null doc_id comes first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagegate.session import materialize

SPAN = 2
FEW_WORDS = 10
MANY_WORDS = 25
BREAK = re.compile(r"((?:(?<=[.!?])\s|\n)\s*)")
SPAN_SCHEMA = "doc_id bigint, version bigint, start int, length int, high bigint, low bigint"


def spans_of(text: str, span: int, few_words: int, many_words: int) -> Iterator[tuple[int, int, bytes]]:
    """(first sentence, number of sentences, digest) of the shortest spans from and up to every sentence."""
    sentences = BREAK.split(text)[::2]
    words = [len(s.split()) for s in sentences]
    ends, end, held = [], 0, 0
    for start in range(len(sentences)):
        while end < len(sentences) and not (held >= many_words or (end - start >= span and held >= few_words)):
            held += words[end]
            end += 1
        if not (held >= many_words or (end - start >= span and held >= few_words)):
            break
        ends.append(end)
        held -= words[start]
    # up to an end before the next start's span is complete, the shortest span begins here
    for start, (end, following) in enumerate(zip(ends, [*ends[1:], len(sentences) + 1])):
        for stop in range(end, max(end + 1, following)) if words[start] else ():
            joined = "\n".join(sentences[start:stop]).encode("utf-8", "surrogatepass")
            yield start, stop - start, xxhash.xxh3_128_digest(joined)


def sentence_spans(documents: DataFrame, span: int, few_words: int, many_words: int) -> DataFrame:
    """The spans of all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, digests = [], []
            for doc_id, version, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for start, length, digest in spans_of(text or "", span, few_words, many_words):
                    rows.append((doc_id, version, start, length))
                    digests.append(digest)
            halves = pa.Array.from_buffers(pa.int64(), 2 * len(digests), [None, pa.py_buffer(b"".join(digests))])
            columns = [pa.array([r[i] for r in rows], t)
                       for i, t in enumerate((pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
            places = pa.array(range(0, 2 * len(digests), 2), pa.int64())
            odd = pa.array(range(1, 2 * len(digests), 2), pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, halves.take(places), halves.take(odd)],
                                             names=["doc_id", "version", "start", "length", "high", "low"])

    return (documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), "text")
            .mapInArrow(run, SPAN_SCHEMA))


def repeated_spans(documents: DataFrame, span: int = SPAN, few_words: int = FEW_WORDS,
                   many_words: int = MANY_WORDS) -> DataFrame:
    """doc_id, version (a hash of the text) and the spans of each document that occur earlier."""
    spans = materialize(sentence_spans(documents, span, few_words, many_words), "sentence-spans")
    place = F.struct("doc_id", "version", "start")
    # stored, so that the join with it can be split where a span is very common
    first = materialize(spans.groupBy("high", "low").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                        .where("n > 1").drop("n"), "first-copies")
    return (spans.join(first, ["high", "low"]).where(~place.eqNullSafe(F.col("first")))
            .groupBy("doc_id", "version").agg(F.collect_set(F.struct("start", "length")).alias("spans")))


def cut_sentences(text: str, spans: list[dict]) -> tuple[str, int, int]:
    """The text without the sentences of the spans, all its sentences, and those removed."""
    pieces = BREAK.split(text)
    gone = {at for s in spans for at in range(s["start"], s["start"] + s["length"])}
    kept = [piece for at, piece in enumerate(pieces) if at // 2 not in gone]
    return "".join(kept), (len(pieces) + 1) // 2, len(gone)


def remove_repeated_passages(documents: DataFrame, span: int = SPAN, few_words: int = FEW_WORDS,
                             many_words: int = MANY_WORDS) -> DataFrame:
    """One row per document: doc_id, text without repeated passages, n_sentences and n_removed."""
    cuts = materialize(repeated_spans(documents, span, few_words, many_words), "sentence-cuts").select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "spans")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    joined = texts.join(cuts, texts["doc_id"].eqNullSafe(cuts["_id"])
                        & (F.xxhash64("text") == cuts["_version"]), "left").select("doc_id", "text", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(text, 0, 0) if not text else cut_sentences(text, spans or [])
                    for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.string()),
                 *(pa.array([r[i] for r in rows], pa.int64()) for i in (1, 2))],
                names=["doc_id", "text", "n_sentences", "n_removed"])

    return joined.mapInArrow(run, "doc_id bigint, text string, n_sentences bigint, n_removed bigint")
