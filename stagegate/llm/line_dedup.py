"""Removal of repeated runs of lines, by a suffix array over line numbers.

Every distinct line that occurs more than once gets a number; lines that occur
once can be in no repeated run and only separate the others.  Suffixes of the
documents' line sequences are ranked by prefix doubling: the rank over twice as
many lines comes from the pair of ranks of both halves.  Suffixes of equal rank
are an interval of the suffix array whose longest common prefix has at least
that many lines, that is, a repeated run; runs of any greater length are made
up of such runs, so ranks over ``run_lines`` lines reveal all of them.

Of each repeated run the first copy stays (smallest doc_id, then first place)
and the lines of all later copies go.  A single line is a run of its own from
``line_words`` words on.  Blank lines are skipped over; they neither count nor
separate.  Only built-in functions, joins and windows are used.

Texts without a repeated run, null and empty ones included, stay as they are.
Rows that repeat both a doc_id and its text count as one document and share
its result.  A null doc_id comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagegate.functions.ranking import with_position
from stagegate.session import materialize

RUN_LINES = 2
LINE_WORDS = 3
PLACE = ("doc_id", "version", "place")


def _lines(documents: DataFrame) -> DataFrame:
    """Every line that is not blank: its place among these, its number in the text, digest and words."""
    numbered = F.transform(F.split("text", "\n"), lambda line, at: F.struct(at.alias("line"), line.alias("text")))
    filled = F.filter(numbered, lambda line: line["text"].rlike(r"\S"))
    return (documents.select(F.col("doc_id"), F.xxhash64("text").alias("version"), F.posexplode(filled).alias("place", "entry"))
            .select(*PLACE, F.col("entry.line").alias("line"), F.unhex(F.md5("entry.text")).alias("digest"),
                    F.regexp_count("entry.text", F.lit(r"\S+")).alias("words")))


def _ranked(repeated: DataFrame, *key: str) -> DataFrame:
    """Ranks for the keys that occur more than once, in the order of the keys."""
    counts = repeated.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return with_position(counts, *map(F.col, key), name="next_rank", kind="bigint")


def _longer(suffixes: DataFrame, step: int) -> DataFrame:
    """Suffix ranks over ``step`` more lines than now; suffixes in no repeated run go."""
    after = suffixes.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"),
                            (F.col("place") - step).alias("_place"), F.col("rank").alias("half"))
    pairs = materialize(
        suffixes.join(after, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("version").eqNullSafe(F.col("_version"))
                      & (F.col("place") == F.col("_place"))).select(*PLACE, "rank", "half"), "suffix-pairs")
    return pairs.join(_ranked(pairs, "rank", "half"), ["rank", "half"]).select(
        *PLACE, F.col("next_rank").alias("rank"))


def _later_copies(suffixes: DataFrame, lines: int) -> DataFrame:
    """Places in all but the first suffix of each interval of equal rank."""
    place = F.struct(*PLACE)
    # stored, so that the join with it can be split where a rank is very common
    first = materialize(suffixes.groupBy("rank").agg(F.min(place).alias("first")), "first-copies")
    return (suffixes.join(first, "rank").where(~place.eqNullSafe(F.col("first")))
            .select("doc_id", "version", F.explode(F.sequence("place", F.col("place") + lines - 1)).alias("place")))


def repeated_lines(documents: DataFrame, run_lines: int = RUN_LINES, line_words: int = LINE_WORDS) -> DataFrame:
    """doc_id, version (a hash of the text) and the sorted numbers of the lines to cut."""
    lines = _lines(documents)
    numbers = _ranked(lines, "digest")
    repeated = materialize(lines.join(numbers, "digest").distinct().select(
        *PLACE, "line", "words", F.col("next_rank").alias("rank")), "repeated-lines")
    found = _later_copies(repeated.where(F.col("words") >= line_words), 1)
    suffixes, covered = repeated.select(*PLACE, "rank"), 1
    while covered < run_lines:
        step = min(covered, run_lines - covered)
        suffixes, covered = _longer(suffixes, step), covered + step
    if run_lines > 1:
        found = found.union(_later_copies(suffixes, run_lines))
    cut = found.select(*(F.col(c).alias(f"_{c}") for c in PLACE)).distinct()
    return (repeated.join(cut, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE], "left_semi")
            .groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("line")).alias("cut")))


def _rest(lines: str, cut: str) -> Column:
    """The lines between the cut ones, joined again."""
    starts = F.concat(F.array(F.lit(-1)), cut)
    ends = F.concat(F.col(cut), F.array(F.size(lines)))
    kept = F.zip_with(starts, ends, lambda s, e: F.slice(F.col(lines), s + 2, e - s - 1))
    return F.array_join(F.flatten(kept), "\n")


def remove_repeated_lines(documents: DataFrame, run_lines: int = RUN_LINES,
                          line_words: int = LINE_WORDS) -> DataFrame:
    """One row per document: doc_id, text without repeated runs, n_lines and n_removed."""
    return _cut(documents.select("doc_id", "text"), run_lines, line_words).select(
        "doc_id", F.col("_rest").alias("text"), F.coalesce("_size", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("_cut"), F.lit(0)).cast("bigint").alias("n_removed"))


def _cut(documents: DataFrame, run_lines: int, line_words: int) -> DataFrame:
    """The documents with _rest (the text that stays), _size (lines before) and _cut."""
    cuts = materialize(repeated_lines(documents, run_lines, line_words), "line-cuts").select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("cut").alias("_cut"))
    joined = (documents.join(cuts, documents["doc_id"].eqNullSafe(F.col("_id"))
                             & (F.xxhash64(documents["text"]) == F.col("_version")), "left")
              .withColumn("_lines", F.split("text", "\n")).withColumn("_size", F.size("_lines")))
    return joined.withColumn("_rest", F.when(F.col("_cut").isNull(), F.col("text")).otherwise(_rest("_lines", "_cut")))


def without_repeated_lines(documents: DataFrame, run_lines: int = RUN_LINES,
                           line_words: int = LINE_WORDS) -> DataFrame:
    """The documents with shortened texts; those of which nothing is left go."""
    left = _cut(documents, run_lines, line_words).where(F.col("_cut").isNull() | F.col("_rest").rlike(r"\S"))
    return left.withColumn("text", F.col("_rest")).select(*documents.columns)
