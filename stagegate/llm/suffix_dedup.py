"""Removal of repeated byte strings, by hashed suffixes.

Every byte goes that lies in a string of ``length`` bytes which also starts
earlier (in a document of smaller doc_id, or earlier in the same one).  Strings
are judged on the texts as given, and never cross documents.

Only the first ``length`` bytes of a suffix matter.  Prefix polynomial hashes
give the hash of any substring in one step.  Sorting every suffix of a corpus
would move many times its size, so suffixes are first put into blocks:
neighbouring ones that share their smallest hash over all short substrings.
Equal suffixes have the same smallest hash.  Blocks whose whole content has
occurred before are repeated throughout and need no more work.  What is left
are the edges of repeated passages: first copies of different blocks with the
same smallest hash, and of blocks that may repeat a string within themselves,
as periodic text does.  Their suffixes are merge-sorted.  A comparison finds the
common extension of two suffixes by binary search over the hashes, and then
looks at one byte.  Neighbours that agree in ``length`` bytes are verified
byte by byte.

No task holds every copy of a common string.  Blocks that repeat within a batch
of documents are settled there, before the shuffle.  The edges of a short string
that very many different passages share are sorted in several parts; the first
copy of each string in each part is then sorted again, spread over the tasks by
its bytes.  A task that is repeated must see its documents in the same batches,
as it does when they are read from a stored table.

A null text is empty.  Rows that repeat both a doc_id and its text count as one
document and share its result.  A null doc_id comes first.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagegate.session import materialize

LENGTH = 100
SHORT = 32
PIECE = 1 << 20
BLOCK = 256
GROUP_BLOCKS = 20_000
BASE = 0x9E3779B97F4A7C15 | 1
BLOCK_SCHEMA = "doc_id bigint, version int, start bigint, n int, mark bigint, content bigint, periodic boolean, later boolean"
EDGE_SCHEMA = "doc_id bigint, version int, start bigint, mark bigint, parts int, data binary"
SORTED_SCHEMA = "doc_id bigint, version int, start bigint, stop bigint, data binary"


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, b, np.uint64)), dtype=np.uint64)
                 for b in (BASE, pow(BASE, -1, 1 << 64)))


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The polynomial hash of every prefix, and the factors that shift a difference of two to the start."""
    up, down = _powers(len(data).bit_length())
    terms = (data.astype(np.uint64) + np.uint64(1)) * up[:len(data)]
    return np.concatenate(([np.uint64(0)], np.cumsum(terms, dtype=np.uint64))), down


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash of each substring of ``length`` bytes, with its bits mixed."""
    prefix, down = prefix_hashes(data)
    hashes = (prefix[length:] - prefix[:-length]) * down[:len(data) - length + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values, covered = np.minimum(values[:-step], values[step:]), covered + step
    return values


def may_repeat(block: bytes, length: int) -> bool:
    """Whether two of the strings that start in a block can be equal.

    All of them share the bytes from the last start to the end of the first
    string; two equal ones hold these bytes a second time, further on.
    """
    starts = len(block) - length + 1
    return block.find(block[starts - 1:length], starts) >= 0


def blocks_of(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(first start, number of starts, smallest hash, content hash) of a text's blocks of suffixes."""
    short = min(SHORT, length)
    for offset in range(0, len(data) - length + 1, PIECE):
        piece = data[offset:offset + PIECE + length - 1]
        marks = _least_ahead(substring_hashes(np.frombuffer(piece, np.uint8), short), length - short + 1)
        cuts = np.concatenate(([0], np.flatnonzero(marks[1:] != marks[:-1]) + 1, [len(marks)]))
        if np.diff(cuts).max() > BLOCK:
            cuts = np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(cuts[:-1], cuts[1:])] + [[len(marks)]])
        chosen, bounds = marks[cuts[:-1]].view(np.int64).tolist(), cuts.tolist()
        for start, stop, mark in zip(bounds, bounds[1:], chosen):
            content = xxhash.xxh3_64_intdigest(piece[start:stop + length - 1])
            yield offset + start, stop - start, mark, content - (1 << 63)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _blocks(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_())
        names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                documents = {(doc_id is not None, doc_id or 0, version): text
                             for doc_id, version, text in zip(*(batch.column(i).to_pylist() for i in range(3)))}
                rows, seen = [], set()
                for known, doc_id, version in sorted(documents):
                    data = _bytes(documents[known, doc_id, version])
                    for start, n, mark, content in blocks_of(data, length):
                        block = (mark, content, n)
                        later = block in seen
                        if not later:
                            seen.add(block)
                        # later copies need no partner any more, so they go to any task
                        rows.append((doc_id if known else None, version, start, n, hash((doc_id, start)) if later else mark,
                                     content, not later and may_repeat(data[start:start + n + length - 1], length), later))
                columns = zip(*rows) if rows else [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return texts.mapInArrow(run, BLOCK_SCHEMA)


class SuffixOrder:
    """Order of the suffixes that start at ``begin``, by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, begin: np.ndarray, length: int):
        self.data, self.begin, self.length = data, begin, length
        self.prefix, self.down = prefix_hashes(data)
        self.whole = self.hashes(begin, length)

    def hashes(self, begin: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[begin + length] - self.prefix[begin]) * self.down[begin]

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many bytes each pair of suffixes has in common, by binary search over prefix hashes."""
        found = np.full(len(one), self.length)
        differ = np.flatnonzero(self.whole[one] != self.whole[other])
        one, other = self.begin[one[differ]], self.begin[other[differ]]
        shared, step = np.zeros(len(differ), np.int64), 1 << (self.length.bit_length() - 1)
        while step:
            ahead = np.minimum(shared + step, self.length)
            shared += step * (self.hashes(one, ahead) == self.hashes(other, ahead))
            step //= 2
        found[differ] = shared
        return found

    def precedes(self, one: np.ndarray, other: np.ndarray, if_equal: np.ndarray) -> np.ndarray:
        """Whether each suffix of ``one`` comes before its partner."""
        shared = self.common(one, other)
        at = np.minimum(shared, self.length - 1)
        return np.where(shared == self.length, if_equal, self.data[self.begin[one] + at] < self.data[self.begin[other] + at])

    def sort(self, mark: np.ndarray) -> np.ndarray:
        """The suffix array of each mark, one after the other; equal suffixes keep their order.

        The first eight bytes are sorted as numbers.  Suffixes that tie are
        merge-sorted, all runs of a width at once: a suffix's new place follows
        from the number of suffixes in the neighbouring run that precede it.
        """
        head = np.zeros(len(self.begin), np.uint64)
        for i in range(min(8, self.length)):
            head = head << np.uint64(8) | self.data[self.begin + i]
        order = np.lexsort((head, mark))
        new = (np.diff(head[order], prepend=head[order[:1]]) != 0) | (np.diff(mark[order], prepend=mark[order[:1]]) != 0)
        ties = np.concatenate(([0], np.flatnonzero(new), [len(order)]))
        first, end = (np.repeat(bound, np.diff(ties)) for bound in (ties[:-1], ties[1:]))
        width = 1
        while len(at := np.flatnonzero(end - first > width)):
            run = (at - first[at]) // width
            start = np.minimum(first[at] + (run ^ 1) * width, end[at])
            low, high = start.copy(), np.minimum(start + width, end[at])
            while len(some := np.flatnonzero(low < high)):
                middle = (low[some] + high[some]) // 2
                before = self.precedes(order[middle], order[at[some]], run[some] % 2 == 1)
                low[some], high[some] = np.where(before, middle + 1, low[some]), np.where(before, high[some], middle)
            merged = order.copy()
            merged[at - (run % 2) * width + low - start] = order[at]
            order, width = merged, width * 2
        return order


def repeated_suffixes(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Ranges of the edges' bytes whose ``length``-byte strings start earlier among them.

    Where a mark has other parts, the first copy of each of its strings is
    returned too, with its bytes in ``data``.
    """
    rows = rows.assign(known=rows["doc_id"].notna(), doc_id=rows["doc_id"].fillna(0).astype("int64"))
    place = ["known", "doc_id", "version", "start"]
    rows = rows.drop_duplicates(place).sort_values(place, kind="stable")
    data = [np.frombuffer(d, np.uint8) for d in rows["data"]]
    sizes = np.array([len(d) for d in data])
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(data)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    whole, begin, mark = np.concatenate(data), (np.cumsum(sizes) - sizes)[owner] + place, rows["mark"].to_numpy()[owner]
    suffixes = SuffixOrder(whole, begin, length)
    order = suffixes.sort(mark)
    same = np.concatenate(([False], suffixes.whole[order[1:]] == suffixes.whole[order[:-1]]))
    for some in np.array_split(np.flatnonzero(same), len(order) // 100_000 + 1):
        one, other = begin[order[some]], begin[order[some - 1]]
        same[some] = (whole[one[:, None] + np.arange(length)] == whole[other[:, None] + np.arange(length)]).all(axis=1)
    later = np.sort(order[same])
    new = (np.diff(later, prepend=-2) != 1) | (np.diff(owner[later], prepend=-1) != 0)
    first, last = later[new], later[np.roll(new, -1)]
    heads = order[~same & (rows["parts"].to_numpy()[owner[order]] > 1)]
    own, at = rows.iloc[owner[np.concatenate((first, heads))]], np.concatenate((first, heads))
    start = own["start"].to_numpy() + place[at]
    return pd.DataFrame({
        "doc_id": own["doc_id"].astype("Int64").where(own["known"]).to_numpy(), "version": own["version"].to_numpy(),
        "start": start, "stop": start + length + np.concatenate((last - first, np.zeros(len(heads), np.int64))),
        "data": [None] * len(first) + [whole[i:i + length].tobytes() for i in begin[heads]]})


def _edges(texts: DataFrame, blocks: DataFrame, length: int) -> DataFrame:
    """The blocks with their bytes."""
    chosen = blocks.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.collect_set(F.struct("start", "n", "mark", "parts")).alias("blocks"))
    held = texts.join(chosen, texts["doc_id"].eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))).select(
        "doc_id", "version", "text", "blocks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, version, text, blocks in zip(*(batch.column(i) for i in range(4))):
                data, blocks = _bytes(text.as_py()), blocks.as_py()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc_id.as_py()] * len(blocks), pa.int64()),
                    "version": pa.array([version.as_py()] * len(blocks), pa.int32()),
                    "start": pa.array([b["start"] for b in blocks], pa.int64()),
                    "mark": pa.array([b["mark"] for b in blocks], pa.int64()),
                    "parts": pa.array([b["parts"] for b in blocks], pa.int32()),
                    "data": pa.array([data[b["start"]:b["start"] + b["n"] + length - 1] for b in blocks], pa.binary())})

    return held.mapInArrow(cut, EDGE_SCHEMA)


def repeated_ranges(texts: DataFrame, length: int, group_blocks: int = GROUP_BLOCKS) -> DataFrame:
    """doc_id, version and byte ranges to remove; ranges may overlap.

    A task sorts the edges of about ``group_blocks`` blocks at a time.
    """
    def in_order(edges: DataFrame, groups: int, *spread: Column | str) -> DataFrame:
        return edges.groupBy(F.pmod(F.xxhash64(*spread), F.lit(groups)).alias("group")).applyInPandas(
            lambda rows: repeated_suffixes(rows, length), SORTED_SCHEMA)

    by_mark, by_content = Window.partitionBy("mark"), Window.partitionBy("mark", "content", "n")
    blocks = (_blocks(texts, length).repartition("mark")
              .withColumn("later", F.col("later") | (F.rank().over(by_content.orderBy("doc_id", "version", "start")) > 1))
              .withColumn("mixed", F.min(F.struct("content", "n")).over(by_mark) != F.max(F.struct("content", "n")).over(by_mark))
              .withColumn("parts", F.ceil(F.count_if(~F.col("later")).over(by_mark) / group_blocks).cast("int"))
              .where("later or mixed or periodic"))
    found = materialize(blocks.select("doc_id", "version", "start", "n", "mark", "later", "parts"), "suffix-blocks")
    repeated = found.where("later").select("doc_id", "version", "start", (F.col("start") + F.col("n") + length - 1).alias("stop"))
    first = found.where("not later")
    part = F.pmod(F.xxhash64("doc_id", "version", "start"), F.col("parts"))
    ordered = materialize(in_order(_edges(texts, first, length), math.ceil(first.count() / group_blocks) or 1, "mark", part), "suffix-order")
    heads = ordered.where("data is not null").withColumns({"mark": F.lit(0), "parts": F.lit(1)})
    merged = in_order(heads, math.ceil(heads.count() / group_blocks) or 1, "data")
    return repeated.union(ordered.where("data is null").union(merged).drop("data"))


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH, group_blocks: int = GROUP_BLOCKS) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the removed spans."""
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.hash("text").alias("version"), "text")
    ranges = (repeated_ranges(texts, length, group_blocks).groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
              .agg(F.collect_list(F.struct("start", "stop")).alias("ranges")))
    ranges = materialize(ranges, "suffix-ranges")
    joined = texts.join(ranges, texts["doc_id"].eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                data, spans, kept, end = _bytes(text.as_py()), [], hashlib.sha256(), 0
                for r in sorted(ranges.as_py() or [], key=lambda r: r["start"]):
                    if spans and r["start"] <= spans[-1]["stop"]:
                        spans[-1]["stop"] = max(spans[-1]["stop"], r["stop"])
                    else:
                        spans.append(r)
                for span in spans:
                    kept.update(data[end:span["start"]])
                    end = span["stop"]
                kept.update(data[end:])
                rows.append((len(data), sum(s["stop"] - s["start"] for s in spans), len(spans), kept.hexdigest(), spans))
            kinds = (*[pa.int64()] * 3, pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    return joined.select("doc_id", "text", "ranges").mapInArrow(
        finish, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, "
                "spans array<struct<start:bigint,stop:bigint>>")
