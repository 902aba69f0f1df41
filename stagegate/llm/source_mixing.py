"""Mixing sources to target word counts by entropy balancing.

Sources get targets by weight; a target stops at a multiple of its source's
words, and what is left over is shared by weight among the others.

Document rates then stay as close to one copy as the targets allow: they
minimise the entropy distance from one copy each, under one constraint per
source, that its rates times its words give the target.  The convex dual of
this problem has one variable per source, and its solution tilts the rates
exponentially: ``rate = exp(tilt * z)``, up to the most copies allowed.  Here
``z = words / (words + mean words)``: a document's entropy counts a mean
document besides its own words, so long documents are not priced out of a
source that must shrink.  A source's rates depend on word counts only.  The
documents are therefore reduced to one histogram per source, and the Newton
steps of all sources run side by side on the executors.

Rates become whole copies by passing the rounding error on from document to
document, longest first, so a source ends within about a short document of its
target.  All steps are deterministic; reruns agree.

A null text has no words.  Documents without words are taken once.  Rows that
repeat a doc_id and size share their number of copies.  Empty tables give
empty results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagegate.functions.ranking import with_position
from stagegate.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
CHUNK_ROWS = 5_000


def word_counts(documents: DataFrame) -> DataFrame:
    """doc_id, source and number of words (runs without ASCII white space)."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string"),
                            F.coalesce(words, F.lit(0)).cast("bigint").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: int = MAX_COPIES) -> DataFrame:
    """source, source_size, documents and target, one row per source.

    Weights go round the sources in code-point order, a null source last.
    The level at which weight times level, cut at the limits, gives the whole
    amount is found by repeated sharing; each step is one aggregate.
    """
    totals = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("last", F.col("source").isNull()), "source-sizes")
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1
    ranked = materialize(
        with_position(totals, F.col("last"), F.col("source").asc_nulls_last())
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(most))), "source-weights")
    amount = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1.0
    while level > before:
        full = F.col("limit") <= F.col("weight") * F.lit(level)
        spent, open_weight = ranked.agg(
            F.sum(F.when(full, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before = level
        if not open_weight:
            break
        level = max(level, (amount - spent) / open_weight)
    return ranked.select("source", "source_size", "documents",
                         F.least("limit", F.col("weight") * F.lit(level)).alias("target"))


def solve_tilt(size: np.ndarray, count: np.ndarray, target: float, mean: float, most: float) -> float:
    """The dual variable at which a source's rates give its target.

    Newton steps on the dual's gradient, kept inside a bracket that shrinks
    with every step; a step that would leave it is replaced by its middle.
    """
    z, words = size / (size + mean), size * count
    low, high, cap = -1.0, 1.0, np.log(most)

    def rates(tilt: float) -> np.ndarray:
        return np.exp(np.minimum(tilt * z, cap))

    while words @ rates(low) > target:
        low *= 2
    while words @ rates(high) < target:
        high *= 2
    tilt = 0.0
    for _ in range(200):
        rate = rates(tilt)
        gap = words @ rate - target
        if abs(gap) <= 1e-9 * max(target, 1.0):
            break
        low, high = (low, tilt) if gap > 0 else (tilt, high)
        slope = (words * z * rate)[tilt * z < cap].sum()
        step = tilt - gap / slope if slope > 0 else low
        tilt = step if low < step < high else (low + high) / 2
    return float(tilt)


def _tilts(targets: DataFrame, sizes: DataFrame, most: int) -> DataFrame:
    """source, mean words and tilt; null where every document takes the most copies or none."""
    histogram = sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))

    def solve(key: tuple, counts: pd.DataFrame, goal: pd.DataFrame) -> pd.DataFrame:
        tilt, mean = None, None
        if len(goal) and len(counts):
            counts = counts.sort_values("size")
            size, n = counts["size"].to_numpy(float), counts["n"].to_numpy(float)
            mean, target = float(size @ n / n.sum()), float(goal["target"].iloc[0])
            if 0 < target < most * (size @ n) * (1 - 1e-9):
                tilt = solve_tilt(size, n, target, mean, most)
        return pd.DataFrame({"source_key": [key[0]], "mean": [mean], "tilt": [tilt]}).astype(
            {"mean": float, "tilt": float})

    # groups are keyed by text, as pandas cannot tell a null key from others
    name = F.concat_ws("", F.when(F.col("source").isNull(), "-").otherwise("+"), "source")
    return (histogram.withColumn("source_key", name).groupBy("source_key")
            .cogroup(targets.withColumn("source_key", name).groupBy("source_key"))
            .applyInPandas(solve, "source_key string, mean double, tilt double"))


def _settle(size: np.ndarray, copies: np.ndarray, owed: float, most: int) -> np.ndarray:
    """Copies after single steps that bring the words still owed closest to zero.

    A step takes one document once more, another once less, or does both.
    """
    some = size > 0
    while some.any() and abs(owed) > size[some].min() / 2:
        more, less = (np.append(np.flatnonzero(can & some), -1) for can in (copies < most, copies > 0))
        gain, loss = (np.append(size[places[:-1]], 0) for places in (more, less))
        order = np.argsort(loss, kind="stable")
        near = np.searchsorted(loss[order], gain - owed)
        choices = order[np.clip(np.stack((near - 1, near)), 0, len(order) - 1)]
        left = owed - gain + loss[choices]
        row, column = np.unravel_index(np.abs(left).argmin(), left.shape)
        if abs(left[row, column]) >= abs(owed) - 1e-6:
            break
        for place, step in ((more[column], 1), (less[choices[row, column]], -1)):
            if place >= 0:
                copies[place] += step
        owed = left[row, column]
    return copies


def _round_copies(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies from rates; each document takes up the error of those before it.

    What a few short documents cannot make up for a long one is settled at the end.
    """
    rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
    copies, owed = [], 0.0
    for size, rate in zip(rows["size"].tolist(), rows["rate"].tolist()):
        low = int(rate + 1e-9)
        owed += rate * size
        take = low + (rate - low > 1e-9 and owed - low * size >= size / 2)
        owed -= take * size
        copies.append(take)
    copies = _settle(rows["size"].to_numpy(float), np.array(copies), owed, most)
    return rows.assign(copies=copies)[["doc_id", "source", "size", "source_size", "target", "copies"]]


def mix(documents: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
        most: int = MAX_COPIES) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies and taken words."""
    sizes = materialize(word_counts(documents), "word-counts")
    targets = materialize(source_targets(sizes, weights, share, most), "source-targets")
    name = F.concat_ws("", F.when(F.col("source").isNull(), "-").otherwise("+"), "source")
    plans = materialize(targets.withColumn("source_key", name)
                        .join(_tilts(targets, sizes, most), "source_key", "left").drop("source_key"), "source-tilts")
    words = F.col("size") / (F.col("size") + F.col("mean"))
    rate = (F.when(F.col("size") == 0, 1.0).when(F.col("target") <= 0, 0.0)
            .when(F.col("tilt").isNull(), F.lit(float(most)))
            .otherwise(F.least(F.lit(float(most)), F.exp(F.col("tilt") * words))))
    chunk = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("documents") / CHUNK_ROWS))
    rated = (sizes.join(plans, sizes["source"].eqNullSafe(plans["source"])).drop(plans["source"])
             .select("doc_id", "source", "size", "source_size", "target", rate.alias("rate"),
                     F.concat_ws(":", name, chunk).alias("chunk")))
    schema = "doc_id bigint, source string, size bigint, source_size bigint, target double, copies int"
    return (rated.groupBy("chunk").applyInPandas(lambda rows: _round_copies(rows, most), schema)
            .withColumn("taken", F.col("size") * F.col("copies")))


def taken_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the number of the copy."""
    number = "copy_number"
    while number in documents.columns:
        number += "_"
    copies = (mix(documents, **options).groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max("copies").alias("_copies")).where("_copies > 0"))
    return (documents.join(copies, documents["doc_id"].eqNullSafe(copies["_id"]))
            .select(*(documents[c] for c in documents.columns),
                    F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias(number)))
