"""Near-duplicate documents by SimHash, found through one-wildcard segment keys.

A document's fingerprint has a bit set where over half of its word shingles'
64-bit hashes have it set.  Fingerprints link when they differ in few bits.
With up to four differing bits and three segments, one segment differs in at
most one bit.  So every fingerprint is indexed under each segment with each
single bit blanked out in turn (64 keys); linked fingerprints always share a
key, and an equality join with a bit count finds them.

Groups of near copies would make very many pairs.  Therefore only what can
change a group is compared: fingerprints are first linked to three leaders per
key; then, within a key, only those outside its largest group so far are
compared with the others.  No link between different groups is lost, and the
components are exact.

A null text counts as empty.  A text without words has fingerprint zero.  Rows
that repeat a doc_id each get a row; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagegate.llm.components import connected_components
from stagegate.session import materialize

#: First bit and width of the segments; with three, one of them differs in at
#: most one bit as long as no more than MOST_BITS bits differ in all.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
MOST_BITS = 2 * len(SEGMENTS) - 1
BLOCK = 1 << 15


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned 64-bit number.

    A-Z are lower-cased; words are separated by ASCII white space.  A text of
    fewer words than a shingle is one shingle; without words it is zero.
    """
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(joined)]))
    if len(starts) > shingle_words:
        starts, ends = starts[:len(starts) - shingle_words + 1], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.fromiter(
            (digest(joined[s:e], 42) for s, e in zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())),
            dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 4, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The keys (numbers) and the fingerprint as a signed bigint, one row per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(len(keys))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(marks.view(np.int64))],
                                             names=[*keys, "mark"])
    return (documents.select(*(F.col(k).cast("bigint").alias(k) for k in keys), F.col("text").cast("string"))
            .mapInArrow(run, ", ".join(f"{k} bigint" for k in (*keys, "mark"))))


def _keys(mark: str) -> Column:
    """The 64 one-wildcard keys of a fingerprint: the blanked bit, then its segment without it."""
    keys = []
    for first, width in SEGMENTS:
        segment = F.shiftrightunsigned(F.col(mark), first)
        for bit in range(width):
            mask = ((1 << width) - 1) & ~(1 << bit)
            keys.append(segment.bitwiseAND(F.lit(mask)) + F.lit((first + bit) << 22))
    return F.array(*keys)


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def mark_components(marks: DataFrame, max_bits: int = 4) -> DataFrame:
    """mark and component for every fingerprint that links to another one."""
    if max_bits > MOST_BITS:
        raise ValueError(f"{len(SEGMENTS)} segments find links of up to {MOST_BITS} bits")
    keys = marks.select("mark", F.explode(_keys("mark")).alias("key"))
    by_key = Window.partitionBy("key")
    leaders = F.array(F.min("mark").over(by_key), F.max("mark").over(by_key),
                      F.min(F.struct(F.xxhash64("mark"), "mark")).over(by_key)["mark"])
    near = F.filter("leaders", lambda m: (m != F.col("mark"))
                    & (F.bit_count(m.bitwiseXOR(F.col("mark"))) <= max_bits))
    stars = (keys.withColumn("leaders", leaders)
             .where(F.element_at("leaders", 1) != F.element_at("leaders", 2))
             .select(F.col("mark").alias("a"), near.alias("near")).where(F.size("near") > 0))
    first = materialize(connected_components(stars.select("a", F.explode("near").alias("b"))), "simhash-groups")

    parted = (marks.select("mark").join(first, marks["mark"] == first["node"], "left")
              .select("mark", F.coalesce("component", "mark").alias("part"))
              .select("mark", "part", F.explode(_keys("mark")).alias("key")).repartition("key"))
    top = F.max(F.struct("n", "part")).over(by_key)["part"]
    mixed = materialize(
        parted.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key", "part")))
        .select("key", "mark", "part", top.alias("largest"),
                (F.min("part").over(by_key) != F.max("part").over(by_key)).alias("is_mixed"))
        .where("is_mixed").drop("is_mixed"), "simhash-mixed")
    outside = mixed.where("part <> largest").select(
        "key", F.col("mark").alias("other"), F.col("part").alias("a"))
    across = (outside.join(mixed.select("key", "mark", F.col("part").alias("b")), "key")
              .where((F.col("a") != F.col("b")) & (_apart("other", "mark") <= max_bits))
              .select("a", "b").distinct())
    second = materialize(connected_components(across).select(
        F.col("node").alias("part"), F.col("component").alias("joined")), "simhash-joined")
    # a fingerprint that links only across parts has not been a node so far
    alone = second.join(first, second["part"] == first["node"], "left_anti").select("part", "part")
    parts = first.select(F.col("node").alias("mark"), F.col("component").alias("part")).union(alone)
    return parts.join(second, "part", "left").select("mark", F.coalesce("joined", "part").alias("component"))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that can be reached over links,
    the document's own included.
    """
    prints = materialize(fingerprints(documents, shingle_words), "fingerprints")
    marks = materialize(prints.groupBy("mark").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    linked = materialize(mark_components(marks, max_bits), "fingerprint-components")
    joined = marks.join(linked, "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    members = joined.join(least, "component").select("mark", "component_id")
    return prints.join(members, "mark").select(
        "doc_id", F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates, and all others.

    The one of smallest doc_id stays; a missing doc_id comes last.  Where rows
    share that doc_id, or none has one, a hash of the text decides, and of rows
    that repeat both, one stays.
    """
    keyed = documents.withColumns({"_id": F.col("doc_id").cast("bigint"), "_version": F.xxhash64("text")})
    prints = materialize(fingerprints(keyed, shingle_words, ("_id", "_version")), "fingerprints")
    linked = materialize(mark_components(prints.select("mark").distinct(), max_bits), "fingerprint-components")
    rows = materialize(prints.join(linked, "mark", "left").groupBy(
        F.coalesce("component", "mark").alias("group"), "_id", "_version").agg(F.count(F.lit(1)).alias("n")), "group-members")
    place = F.struct(F.col("_id").isNull().alias("missing"), "_id", "_version")
    first = materialize(rows.groupBy("group").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("members"))
                        .where("members > 1").drop("members"), "group-leaders")
    dropped = rows.join(first, "group").where(~place.eqNullSafe(F.col("first")))

    def among(other: DataFrame, how: str, kept: DataFrame) -> DataFrame:
        other = other.select(F.col("_id").alias("_other"), F.col("_version").alias("_other_version"))
        return kept.join(other, F.col("_id").eqNullSafe(F.col("_other")) & (F.col("_version") == F.col("_other_version")), how)

    kept, repeated = among(dropped, "left_anti", keyed), rows.where("n > 1")
    once = among(repeated, "left_semi", kept).dropDuplicates(["_id", "_version"])
    return among(repeated, "left_anti", kept).unionByName(once).select(*documents.columns)
