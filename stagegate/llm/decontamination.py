"""Benchmark decontamination with suffix arrays over the training documents.

Each batch of training documents is one shard.  Its suffix array lists the
word positions at which a benchmark passage could begin, in the order of the
words that follow.  Every suffix of the benchmark items is then looked up in
it by binary search.  Consecutive finds along the same alignment add up to
the longest verbatim matches, whose places are returned; all words inside a
found window count as hit.

A window is ``window`` consecutive words of an item; a shorter item is one
window.  Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased; a null text has none.

The benchmark is a given set of queries.  It is sent to the executors in
blocks of at most ``block_words`` words, so its size does not matter; the
documents are read once per block.  Rows that repeat a doc_id each get a row.
An empty benchmark hits nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagegate.session import materialize

WINDOW = 10
BLOCK_WORDS = 2_000_000
SHARD_WORDS = 4_000_000
NOT_WORD = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in bytes(range(256)).lower())
FOUND_SCHEMA = "row bigint, doc_id bigint, n_words bigint, matches array<struct<start:int,stop:int,item:string>>"
MATCHES = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("item", pa.string())]))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text: bytes outside words become spaces, A-Z become a-z."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(NOT_WORD).split()


class BenchmarkBlock:
    """Windows of some benchmark items as rows of word numbers, ready to be looked up."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.names = [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        rows, owners, places = [], [], []
        for owner, (_, words) in enumerate(items):
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                part = ids[at:at + window]
                rows.append(part + [0] * (window - len(part)))
                owners.append(owner)
                places.append(at)
        self.windows = np.array(rows, ">u4").reshape(-1, window)
        self.owners, self.places = np.array(owners, np.int64), np.array(places, np.int64)
        self.lengths = (self.windows > 0).sum(axis=1)


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as fixed-width byte strings, which sort in the same order."""
    return np.ascontiguousarray(rows, ">u4").view(f"S{rows.shape[1] * 4}").ravel()


def find_windows(ids: np.ndarray, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word position, benchmark window) of all verbatim occurrences.

    ``ids`` are the word numbers of a shard; words that no item has, and ends
    of documents, are 0, and no suffix of interest runs across one.
    """
    stops = np.flatnonzero(np.concatenate((ids, [0])) == 0)
    room = stops[np.searchsorted(stops, np.arange(len(ids)))] - np.arange(len(ids))
    positions, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length in np.unique(block.lengths):
        starts = np.flatnonzero(room >= length)
        suffixes = _as_keys(ids[starts[:, None] + np.arange(length)])
        order = np.argsort(suffixes, kind="stable")
        starts, suffixes = starts[order], suffixes[order]
        wanted = np.flatnonzero(block.lengths == length)
        tests = _as_keys(block.windows[wanted, :length])
        low, high = np.searchsorted(suffixes, tests, "left"), np.searchsorted(suffixes, tests, "right")
        hits = high - low
        within = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
        positions.append(starts[np.repeat(low, hits) + within])
        found.append(np.repeat(wanted, hits))
    return np.concatenate(positions), np.concatenate(found)


def longest_matches(positions: np.ndarray, found: np.ndarray, block: BenchmarkBlock) -> np.ndarray:
    """Rows (start, length, item) of maximal verbatim matches, by start.

    Windows of one item that follow each other in the item and in the shard
    alike belong to one longer match.
    """
    owner, shift = block.owners[found], positions - block.places[found]
    order = np.lexsort((positions, shift, owner))
    positions, owner, shift = positions[order], owner[order], shift[order]
    lengths = block.lengths[found[order]]
    if not len(order):
        return np.zeros((0, 3), np.int64)
    new = np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(shift) != 0) | (np.diff(positions) != 1)))
    first, last = np.flatnonzero(new), np.concatenate((np.flatnonzero(new)[1:], [len(new)])) - 1
    matches = np.stack((positions[first], positions[last] + lengths[last] - positions[first], owner[first]), axis=1)
    return matches[np.argsort(matches[:, 0], kind="stable")]


def _search_shard(rows: list[tuple], block: BenchmarkBlock) -> pa.RecordBatch:
    """The matches of one shard of documents, given as (row, doc_id, word numbers)."""
    ends = np.cumsum([len(ids) + 1 for _, _, ids in rows])
    joined = np.zeros(ends[-1], np.int64)
    for end, (_, _, ids) in zip(ends, rows):
        joined[end - 1 - len(ids):end - 1] = ids
    matches = longest_matches(*find_windows(joined, block), block)
    bounds = np.searchsorted(matches[:, 0], np.concatenate(([0], ends)))
    listed = []
    for at, (_, _, ids) in enumerate(rows):
        begin = int(ends[at]) - 1 - len(ids)
        listed.append([{"start": s - begin, "stop": s - begin + n, "item": block.names[item]}
                       for s, n, item in matches[bounds[at]:bounds[at + 1]].tolist()])
    return pa.RecordBatch.from_arrays(
        [pa.array([r for r, _, _ in rows], pa.int64()), pa.array([d for _, d, _ in rows], pa.int64()),
         pa.array([len(ids) for _, _, ids in rows], pa.int64()), pa.array(listed, MATCHES)],
        names=["row", "doc_id", "n_words", "matches"])


def _find(documents: DataFrame, block: BenchmarkBlock) -> DataFrame:
    sent = documents.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = sent.value
        shard, words = [], 0
        for batch in batches:
            for row, doc_id, text in zip(*(batch.column(i) for i in range(3))):
                ids = np.array([block.numbers.get(w, 0) for w in split_words(text.as_py())], np.int64)
                shard.append((row.as_py(), doc_id.as_py(), ids))
                words += len(ids) + 1
                if words >= SHARD_WORDS:
                    yield _search_shard(shard, block)
                    shard, words = [], 0
        if shard:
            yield _search_shard(shard, block)
    return documents.mapInArrow(run, FOUND_SCHEMA)


def benchmark_blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of bounded size; at least one, which may be empty."""
    items, words, sent = [], 0, False
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        items.append((item_id or "null", split_words(text)))
        words += len(items[-1][1])
        if words >= block_words:
            yield BenchmarkBlock(items, window)
            items, words, sent = [], 0, True
    if items or not sent:
        yield BenchmarkBlock(items, window)


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words and matches (start, stop, item) in words."""
    texts = documents.select(F.monotonically_increasing_id().alias("row"),
                             F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string"))
    found = None
    for block in benchmark_blocks(benchmark, window, block_words):
        part = _find(texts, block)
        if found is None:
            found, several = part, False
        else:
            found, several = materialize(found.union(part), "benchmark-matches"), True
    if several:
        found = found.groupBy("row", "doc_id", "n_words").agg(
            F.flatten(F.collect_list("matches")).alias("matches"))
    return found.drop("row")


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: n_words, n_hit, n_items, items_sha256, contaminated, longest_match.

    items_sha256 is the digest of the sorted, comma-joined ids of the items found.
    """
    covered = F.aggregate(
        F.array_sort("matches"), F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda so_far, m: F.struct(
            (so_far["hit"] + F.greatest(F.lit(0), m["stop"] - F.greatest(so_far["end"], m["start"]))).alias("hit"),
            F.greatest(so_far["end"], m["stop"]).alias("end")),
        lambda so_far: so_far["hit"].cast("bigint"))
    items = F.array_sort(F.array_distinct("matches.item"))
    longest = F.coalesce(F.array_max(F.transform("matches", lambda m: m["stop"] - m["start"])), F.lit(0))
    return (find_leaks(documents, benchmark, window, block_words)
            .select("doc_id", "n_words", covered.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), longest.alias("longest_match"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def clean_documents(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window.

    Each text is judged by itself, also where doc_ids are missing or repeated.
    """
    texts = documents.select(F.xxhash64("text").alias("doc_id"), "text")
    hit = decontaminate(texts, benchmark, window).where("contaminated").select(F.col("doc_id").alias("_hit")).distinct()
    return documents.join(hit, F.xxhash64(documents["text"]) == hit["_hit"], "left_anti")
