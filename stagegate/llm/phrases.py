"""Collocations: the phrases whose words occur together far more often than apart.

A phrase is cut into two parts where that scores lowest; the score compares
how often the phrase occurs with how often its parts do.  Per language, the
best phrases are found by best-first growth, without counting every phrase:

* Words and pairs of frequent words are counted first.
* A phrase occurs at most as often as its beginning, and its first part at
  least as often as its first word.  So the count of a beginning bounds the
  score of all phrases that grow from it, and likewise for endings.
* The best pairs suggest a score that enough phrases will reach.  Only phrases
  whose bounds reach it are counted.  This covers every phrase of such a score,
  its parts, and all longer phrases that may replace it.
* A language in which too few phrases reach the score goes another round with
  a lower one, down to zero if need be.  So the last phrase returned, and all
  that tie with it, are settled exactly.

Which phrases to count is sent to the tasks as bit tables of fixed size.  A
table that fills up lets more phrases through; every count stays exact.

A null text is empty and a null language is ``und``.  Repeated rows count
repeatedly; an empty table has no phrases.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagegate.session import materialize

MOST_WORDS = 4
TABLE_BITS = 25
HELD_PHRASES = 300_000
HELD_WORDS = 400_000
TEXTS = 500
STOP = b"\xff"  # in no UTF-8 text
#: A-Z in lower case, tabs as spaces, and STOP for every character that ends a piece.
PLAIN = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in bytes(range(256)).lower())
FACTOR = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "lang string, phrase string, f bigint"


class WordMarks(dict):
    """64-bit marks of words of one language; a break between pieces has mark 0."""

    def __init__(self, lang: str):
        super().__init__({STOP: 0})
        self.seed = xxhash.xxh32_intdigest(lang.encode())

    def __missing__(self, word: bytes) -> int:
        self[word] = mark = xxhash.xxh64_intdigest(word, self.seed) | 1
        return mark


def phrase_marks(marks: np.ndarray, words: int) -> np.ndarray:
    """Marks of the phrases of so many words that start at each word; 0 across a break."""
    found, whole = marks, marks != 0
    for more in range(1, words):
        found = found[:-1] * FACTOR + marks[more:]
        whole = whole[:-1] & (marks[more:] != 0)
    return np.where(whole, found | np.uint64(1), np.uint64(0))


def in_table(table: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each mark's bit is set; never for mark 0."""
    place = (marks >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return ((table[place >> 3] >> (place & 7).astype(np.uint8)) & 1).astype(bool) & (marks != 0)


def bit_table(phrases: DataFrame, words: int) -> np.ndarray:
    """A table of 2^TABLE_BITS bits with those of the phrases set, built on the executors."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks: dict[str, WordMarks] = {}
        for batch in batches:
            langs, some = (column.to_pylist() for column in batch.columns)
            for lang in set(langs) - marks.keys():
                marks[lang] = WordMarks(lang)
            flat = np.array([marks[lang][word] for lang, phrase in zip(langs, some)
                             for word in phrase.encode().split(b" ")], np.uint64)
            found = phrase_marks(flat, words)[::words] >> np.uint64(64 - TABLE_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64))], ["place"])

    # Spark's bitmaps hold 32,768 bits each and are numbered from 1 for places from 1
    place = F.col("place") + 1
    maps = (phrases.select("lang", "phrase").mapInArrow(places, "place bigint")
            .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    for row in maps:
        table[(row["bucket"] - 1) * 4096:row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return table


def _count(documents: DataFrame, words: int, tables: dict[str, np.ndarray]) -> DataFrame:
    """How often each phrase of so many words occurs per language, for phrases that the tables let through.

    ``inner`` must hold a phrase's beginning and its ending, both one word
    shorter; of ``first``, which holds beginnings, and ``last``, which holds
    endings, one suffices.
    """
    def wanted(marks: np.ndarray) -> np.ndarray:
        shorter = phrase_marks(marks, words - 1)
        passed = phrase_marks(marks, words) != 0
        if "inner" in tables:
            inner = in_table(tables["inner"], shorter)
            passed &= inner[:-1] & inner[1:]
        if "first" in tables:
            passed &= in_table(tables["first"], shorter)[:-1] | in_table(tables["last"], shorter)[1:]
        return np.flatnonzero(passed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        marks: dict[str, WordMarks] = {}

        def result() -> pa.RecordBatch:
            rows = [(lang, list(c), list(c.values())) for lang, c in counts.items()]
            counts.clear()
            return pa.RecordBatch.from_arrays([
                pa.array([lang for lang, phrases, _ in rows for _ in phrases], pa.string()),
                pa.array([p for _, phrases, _ in rows for p in phrases], pa.binary()).cast(pa.string()),
                pa.array([n for *_, numbers in rows for n in numbers], pa.int64())], ["lang", "phrase", "f"])

        for part in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(*(c.to_pylist() for c in part.columns)):
                texts.setdefault(lang, []).append(text)
            for lang, some in texts.items():
                found = STOP.join(some).translate(PLAIN).replace(STOP, b" \xff ").split()
                counter = counts.setdefault(lang, Counter())
                if words == 1:
                    counter.update(found)
                    del counter[STOP]
                elif len(found) >= words:
                    known = marks.setdefault(lang, WordMarks(lang))
                    starts = wanted(np.fromiter(map(known.__getitem__, found), np.uint64, len(found)))
                    for at in range(0, len(starts), HELD_PHRASES):
                        counter.update([b" ".join(found[s:s + words]) for s in starts[at:at + HELD_PHRASES].tolist()])
                        if len(counter) > HELD_PHRASES:
                            yield result()
                            counter = counts.setdefault(lang, Counter())
            if sum(map(len, counts.values())) > HELD_PHRASES:
                yield result()
            if sum(map(len, marks.values())) > HELD_WORDS:
                marks.clear()
        yield result()

    return documents.mapInArrow(run, COUNTS).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _score(together: Column, apart: Column) -> Column:
    """2,000,000 times the first over the second, rounded down; products may pass 64 bits."""
    wide = "decimal(19,0)"
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * together.cast(wide), apart.cast(wide))


def _part(start: int, stop: int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start + 1, stop - start), " ")


def scored(phrases: DataFrame, counts: DataFrame, words: int) -> DataFrame:
    """lang, phrase, words, a, l, r and score at the lowest-scoring cut; without phrases that miss a part's count."""
    cuts = F.array(*(F.struct(F.lit(k).alias("cut"), _part(0, k).alias("left"), _part(k, words).alias("right"))
                     for k in range(1, words)))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    every = (phrases.select("lang", "phrase", F.col("f").alias("a"), F.inline(cuts))
             .join(left, ["lang", "left"]).join(right, ["lang", "right"])
             .withColumn("score", _score(F.col("a"), F.col("l") + F.col("r"))))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("c")
    return (every.groupBy("lang", "phrase").agg(F.first("a").alias("a"), lowest, F.count(F.lit(1)).alias("cuts"))
            .where(F.col("cuts") == words - 1)
            .select("lang", "phrase", F.lit(words).alias("words"), "a", "c.l", "c.r", "c.score"))


def _reached(phrases: DataFrame, wanted: int) -> DataFrame:
    """Per language the highest score that ``wanted`` phrases reach; 0 where there are fewer.

    Scores are whole numbers up to a million, which bounds the rows of a window.
    """
    per_score = phrases.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    return (per_score.withColumn("above", above).groupBy("lang")
            .agg(F.coalesce(F.max(F.when(F.col("above") >= wanted, F.col("score"))), F.lit(0)).alias("goal")))


def _grown(documents: DataFrame, words: DataFrame, pairs: DataFrame, goals: DataFrame, least: int) -> tuple:
    """Counts of the phrases of three and four words that matter to phrases reaching their language's goal."""
    result, shorter = [], pairs
    for length in range(3, MOST_WORDS + 1):
        ends = (shorter.join(goals, "lang")
                .withColumns({"head": _part(0, 1), "tail": _part(length - 2, length - 1)})
                .join(words.select("lang", F.col("phrase").alias("head"), F.col("f").alias("head_f")), ["lang", "head"])
                .join(words.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("tail_f")), ["lang", "tail"]))
        bounds = materialize(ends.select("lang", "phrase", (
            _score(F.col("f"), F.col("f") + F.col("head_f")) >= F.col("goal")).alias("grows_on"), (
            _score(F.col("f"), F.col("f") + F.col("tail_f")) >= F.col("goal")).alias("grows_back")), "phrase-bounds")
        tables = {"first": bit_table(bounds.where("grows_on"), length - 1),
                  "last": bit_table(bounds.where("grows_back"), length - 1)}
        if length == 3:  # all frequent pairs are known, so others can be left out
            tables["inner"] = bit_table(bounds, length - 1)
        shorter = materialize(_count(documents, length, tables).where(F.col("f") >= least), f"phrases-of-{length}")
        result.append(shorter)
    return tuple(result)


def _kept(candidates: DataFrame, longer: DataFrame, share: int) -> DataFrame:
    """Candidates that no longer phrase replaces, one that occurs almost as often.

    Between a phrase and a longer one lie phrases of one word more that occur
    at least as often as the longer one, so those decide.
    """
    size = F.size(F.split("phrase", " "))
    inside = F.array(F.array_join(F.slice(F.split("phrase", " "), F.lit(1), size - 1), " "),
                     F.array_join(F.slice(F.split("phrase", " "), F.lit(2), size - 1), " "))
    most = (longer.select("lang", F.explode(inside).alias("phrase"), "f")
            .groupBy("lang", "phrase").agg(F.max("f").alias("longer")))
    return (candidates.join(most, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a"))).drop("longer"))


def _best(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases per language with their rank; first within parts of a language, then over them."""
    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    return (some.where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top))


def collocations(documents: DataFrame, top: int = 2000, least: int = 30, share: int = 80) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``top`` phrases of two to four words.

    ``a`` counts the phrase, ``l`` and ``r`` its parts, ``n`` all words of the
    language.  Phrases occur ``least`` times or more.  One is left out when a
    longer one that holds it occurs at least ``share`` percent as often.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    every_word = materialize(_count(texts, 1, {}), "words")
    totals = every_word.groupBy("lang").agg(F.sum("f").alias("n"))
    words = every_word.where(F.col("f") >= least)
    pairs = materialize(_count(texts, 2, {"inner": bit_table(words, 1)}).where(F.col("f") >= least), "word-pairs")
    scored_pairs = materialize(scored(pairs, words, 2), "scored-pairs")

    wanted, settled, goals = 2 * top, [], materialize(_reached(scored_pairs, 2 * top), "phrase-goals")
    while not goals.isEmpty():
        triples, fours = _grown(texts, words, pairs, goals, least)
        counts = words.unionByName(pairs).unionByName(triples)
        candidates = scored_pairs.unionByName(scored(triples, counts, 3)).unionByName(scored(fours, counts, 4))
        reached = candidates.join(goals, "lang").where("score >= goal")
        kept = materialize(_kept(reached, triples.unionByName(fours), share), "kept-phrases")
        enough = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        judged = materialize(goals.join(enough, "lang", "left").withColumn(
            "done", (F.col("goal") == 0) | (F.coalesce("found", F.lit(0)) >= top)), "judged-goals")
        settled.append(kept.join(judged.where("done").select("lang"), "lang", "left_semi"))
        wanted *= 4
        goals = materialize(_reached(scored_pairs.join(judged.where("not done").select("lang"), "lang", "left_semi"),
                                     wanted), "phrase-goals")
    if not settled:
        settled = [scored_pairs.withColumn("goal", F.lit(0))]
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return _best(found, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
