"""Exact deduplication through a sharded cuckoo-filter index of live digests.

The index has one row per shard: a cuckoo filter over the shard's digests and,
beside it, the shard's stored content (each live digest with the document kept
for it and the number of copies seen).  A digest that the filter has never seen
is new without any further look; a filter hit is verified against the stored
content, so a filter's false positives never make two texts equal.  When an
insertion finds no free slot, the filter is rebuilt at twice the size from the
stored keys.

Texts are identified by SHA-256 over their UTF-8 bytes; a null text counts as
empty.  Copies are combined within each batch before they are sent to a shard,
so a text with very many copies does not load its shard, and the number of
shards grows with the number of documents, so a shard stays small.

Rows that repeat a doc_id share its decision.  A null doc_id is kept only when
no other copy has an id.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagegate.session import materialize

SLOTS = 4
MAX_MOVES = 200
INDEX_SCHEMA = ("shard int, filter binary, digests array<binary>, keep_ids array<bigint>, "
                "copies array<bigint>")


class CuckooFilter:
    """A set of digests with 16-bit fingerprints, four to a bucket; supports deletion."""

    def __init__(self, buckets: int = 1024, slots: bytes | None = None):
        self.slots = array("H", slots) if slots else array("H", bytes(2 * SLOTS * buckets))
        self.mask = len(self.slots) // SLOTS - 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:8], "big") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _find(self, bucket: int, mark: int) -> int:
        """The slot in ``bucket`` that holds ``mark``, or -1; a free slot holds 0."""
        start = bucket * SLOTS
        for slot in range(start, start + SLOTS):
            if self.slots[slot] == mark:
                return slot
        return -1

    def contains(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return self._find(first, mark) >= 0 or self._find(second, mark) >= 0

    def insert(self, digest: bytes) -> bool:
        """False when no slot could be freed; the filter must then be rebuilt."""
        mark, first, second = self._places(digest)
        bucket = first
        for bucket in (first, second):
            if (slot := self._find(bucket, 0)) >= 0:
                self.slots[slot] = mark
                return True
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + move % SLOTS
            mark, self.slots[slot] = self.slots[slot], mark
            bucket = self._other(bucket, mark)
            if (free := self._find(bucket, 0)) >= 0:
                self.slots[free] = mark
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Remove one entry of a digest that was inserted."""
        mark, first, second = self._places(digest)
        slot = self._find(first, mark)
        if slot < 0:
            slot = self._find(second, mark)
        if slot >= 0:
            self.slots[slot] = 0

    @classmethod
    def rebuilt(cls, buckets: int, digests) -> CuckooFilter:
        """A filter of at least ``buckets`` buckets that holds all of ``digests``."""
        while True:
            fresh = cls(buckets)
            if all(fresh.insert(digest) for digest in digests):
                return fresh
            buckets *= 2


def _update_shard(key: tuple, shard: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """Apply insertions, and deletions (``copies`` of 0), to one shard of the index."""
    stored: dict[bytes, list] = {}
    live = CuckooFilter()
    for row in shard.itertuples():
        live = CuckooFilter(slots=row.filter)
        stored = {bytes(d): [k, n] for d, k, n in zip(row.digests, row.keep_ids, row.copies)}
    for digest, doc_id, copies in zip(changes["digest"], changes["doc_id"], changes["copies"]):
        digest = bytes(digest)
        doc_id = None if pd.isna(doc_id) else int(doc_id)
        known = stored.get(digest) if live.contains(digest) else None
        if copies == 0:
            if known:
                live.delete(digest)
                del stored[digest]
        elif known:
            known[0] = doc_id if known[0] is None else max(known[0], doc_id if doc_id is not None else known[0])
            known[1] += copies
        else:
            stored[digest] = [doc_id, copies]
            if not live.insert(digest):
                live = CuckooFilter.rebuilt(2 * (live.mask + 1), stored)
    return pd.DataFrame({
        "shard": [key[0]], "filter": [live.slots.tobytes()], "digests": [list(stored)],
        "keep_ids": [[k for k, _ in stored.values()]], "copies": [[int(n) for _, n in stored.values()]]})


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per digest of each batch: its largest doc_id and number of copies."""
    for batch in batches:
        batch["doc_id"] = batch["doc_id"].astype("Int64")
        yield (batch.groupby("digest", sort=False)
               .agg(doc_id=("doc_id", "max"), copies=("digest", "size")).reset_index())


def with_digests(documents: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of each whole text."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))


def shard_count(rows: int, shard_rows: int = 50_000) -> int:
    """So many shards that each has about ``shard_rows`` digests."""
    return max(1, math.ceil(rows / shard_rows))


def _change_index(index: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    spark = changes.sparkSession
    if index is None:
        index = spark.createDataFrame([], INDEX_SCHEMA)
    # the shard comes from digest bytes that the filter's places do not use
    shard = F.pmod(F.conv(F.hex(F.substring("digest", 25, 7)), 16, 10).cast("bigint"), F.lit(shards))
    changes = changes.withColumn("shard", shard.cast("int"))
    return (index.groupBy("shard").cogroup(changes.groupBy("shard"))
            .applyInPandas(_update_shard, INDEX_SCHEMA))


def insert(index: DataFrame | None, digests: DataFrame, shards: int) -> DataFrame:
    """The index (None: an empty one) after inserting rows of doc_id and digest."""
    combined = digests.select("doc_id", "digest").mapInPandas(
        _combine, "digest binary, doc_id bigint, copies bigint")
    return _change_index(index, combined, shards)


def delete(index: DataFrame, digests: DataFrame, shards: int) -> DataFrame:
    """The index without the given digests; unknown ones are ignored."""
    gone = digests.select("digest", F.lit(None).cast("bigint").alias("doc_id"),
                          F.lit(0).cast("bigint").alias("copies")).distinct()
    return _change_index(index, gone, shards)


def live_digests(index: DataFrame) -> DataFrame:
    """One row per live digest: digest, keep_id and copies."""
    zipped = F.explode(F.arrays_zip("digests", "keep_ids", "copies")).alias("entry")
    return index.select(zipped).select(
        F.col("entry.digests").alias("digest"), F.col("entry.keep_ids").alias("keep_id"),
        F.col("entry.copies").alias("copies"))


def deduplicate(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Of equal texts, the document with the largest doc_id is kept.
    """
    digests = materialize(with_digests(documents), "digests")
    index = materialize(insert(None, digests, shard_count(digests.count())), "digest-index")
    return digests.join(live_digests(index), "digest", "left").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
