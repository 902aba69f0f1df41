"""Quality of documents by co-training a text classifier and a metadata classifier.

Both are logistic regressions on hashed features of one view of a document:
the words and the make-up of its text, or its source, language and length.
They learn from labelled documents; a document is good when its quality label
is 1 and it is not toxic.  In each round either classifier labels documents
of an unlabelled pool that it is sure of, and the other one learns from them
too.  Both are calibrated on labelled documents held back from the training,
and the calibrated views are added up to score every document.

Only the fit uses samples, of at most ``labelled`` and ``pool`` documents,
drawn by a hash of doc_id; all tasks draw them, and one task fits on them.
Of equal texts a labelled one counts, the worst if labels differ.  Scores are
for all documents.  Without usable labels every document scores 0.5 and stays.  Null
texts count as empty, and null metadata is a value of its own.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagegate.llm.decontamination import split_words
from stagegate.session import materialize

LABELLED, POOL, ROUNDS = 20_000, 5_000, 3
SIZE = 1 << 20
SURE = 0.98
LEAST_DOCUMENTS = 5
PREFIX = 5
LETTERS = bytes(b for b in range(256) if 65 <= b <= 90 or 97 <= b <= 122 or b >= 128)
UPPER = bytes(range(65, 91))
METADATA = ("lang", "source", "n_chars")


def _numbers(names: list[bytes]) -> np.ndarray:
    return np.unique(np.fromiter((zlib.crc32(n) & (SIZE - 1) for n in names), np.int32, len(names)))


def text_features(text: str | None) -> np.ndarray:
    """Numbers of a text's words, word beginnings and make-up."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = split_words(text)
    distinct = set(words)
    letters = len(data) - len(data.translate(None, LETTERS))
    upper = len(data) - len(data.translate(None, UPPER))
    space = data.count(b" ") + data.count(b"\n")
    length, count = max(1, len(data)), max(1, len(words))
    shape = [("letters", 20 * letters // length), ("symbols", 40 * (length - letters - space) // length),
             ("upper", 10 * upper // max(1, letters)), ("distinct", min(20 * len(distinct) // count, 20)),
             ("words", int(np.log2(count))), ("word", min(letters // count, 20))]
    return _numbers([*distinct, *(b"^" + w for w in {w[:PREFIX] for w in distinct}),
                     *(f"#{name}={value}".encode() for name, value in shape)])


def metadata_features(lang: str | None, source: str | None, n_chars: int | None) -> np.ndarray:
    """Numbers of a document's metadata values."""
    length = None if n_chars is None else int(2 * np.log2(max(1, n_chars)))
    return _numbers([f"lang={lang}".encode(), f"source={source}".encode(), f"length={length}".encode()])


@dataclass
class View:
    """A calibrated linear classifier on one view's feature numbers."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum(dtype=float) for r in rows]) + self.bias

    def logits(self, rows: list[np.ndarray]) -> np.ndarray:
        """Calibrated log-odds that a document is good."""
        return np.clip(self.slope * self.margins(rows) + self.shift, -30, 30)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_view(rows: list[np.ndarray], good: np.ndarray, steps: int = 300) -> View:
    """Logistic regression by Adam steps on features that tell the classes apart."""
    lengths = np.array([len(r) for r in rows])
    features, of = np.concatenate(rows), np.repeat(np.arange(len(rows)), lengths)
    seen = np.bincount(features, minlength=SIZE)
    with_good = np.bincount(features, weights=good[of], minlength=SIZE)
    rate = good.mean()
    score = (with_good - seen * rate) / np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9))
    chosen = np.flatnonzero((seen >= LEAST_DOCUMENTS) & (np.abs(score) > 3))
    place = np.full(SIZE, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    columns, use = place[features], place[features] >= 0
    columns, of = columns[use], of[use]
    weights = np.zeros(len(chosen) + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin = np.bincount(of, weights=weights[columns], minlength=len(rows)) + weights[-1]
        error = (_sigmoid(margin) - good) / len(rows)
        slope = np.append(np.bincount(columns, weights=error[of], minlength=len(chosen)), error.sum())
        slope += 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    full = np.zeros(SIZE, np.float32)
    full[chosen] = weights[:-1]
    return View(full, float(weights[-1]))


def calibrate(view: View, rows: list[np.ndarray], good: np.ndarray) -> None:
    """Fit slope and shift so that the view's log-odds hold on documents it has not seen."""
    margin = view.margins(rows)
    aim = np.where(good > 0, (good.sum() + 1) / (good.sum() + 2), 1 / (len(good) - good.sum() + 2))
    slope, shift = 0.1, float(np.log((good.mean() + 1e-3) / (1 - good.mean() + 1e-3)))
    for _ in range(50):
        p = _sigmoid(slope * margin + shift)
        w, error = p * (1 - p) + 1e-6, p - aim
        hessian = np.array([[(w * margin ** 2).sum() + 1e-3, (w * margin).sum()], [(w * margin).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [(error * margin).sum(), error.sum()])
        slope, shift = slope - np.clip(step[0], -1, 1), shift - np.clip(step[1], -1, 1)
    view.slope, view.shift = max(0.0, float(slope)), float(shift)


def co_train(views: list[list[np.ndarray]], good: np.ndarray, pool: list[list[np.ndarray]],
             rounds: int = ROUNDS) -> tuple[list[View], float] | None:
    """The calibrated classifiers of both views and the log-odds of the labels.

    ``views`` and ``pool`` hold each view's rows.  None without both classes.
    """
    held = np.arange(len(good)) % 5 == 0
    if min(good[held].sum(), (1 - good[held]).sum(), good[~held].sum(), (1 - good[~held]).sum()) < 1:
        return None
    taught = [np.full(len(pool[0]), -1.0) for _ in views]
    for turn in range(rounds + 1):
        models = []
        for own, (rows, more) in enumerate(zip(views, pool)):
            extra = np.flatnonzero(taught[own] >= 0)
            model = fit_view([rows[i] for i in np.flatnonzero(~held)] + [more[i] for i in extra],
                             np.concatenate((good[~held], taught[own][extra])))
            calibrate(model, [rows[i] for i in np.flatnonzero(held)], good[held])
            models.append(model)
        if turn < rounds and len(pool[0]):
            for own in range(2):
                sure = _sigmoid(models[1 - own].logits(pool[1 - own]))
                taught[own] = np.where(sure > SURE, 1.0, np.where(sure < 1 - SURE, 0.0, -1.0))
    rate = float(np.clip(good.mean(), 1e-3, 1 - 1e-3))
    return models, float(np.log(rate / (1 - rate)))


def _metadata(documents: DataFrame) -> list:
    """The metadata columns; one that a table lacks is null throughout."""
    kinds = dict(zip(METADATA, ("string", "string", "bigint")))
    return [(documents[c] if c in documents.columns else F.lit(None)).cast(kinds[c]).alias(f"_{c}") for c in METADATA]


def fit(documents: DataFrame, labels: DataFrame, labelled: int = LABELLED, pool: int = POOL,
        rounds: int = ROUNDS) -> bytes | None:
    """Train on bounded samples of both tables; returns the stored classifiers."""
    given = (labels.where("doc_id is not null and quality is not null")
             .groupBy(F.col("doc_id").alias("_id"))
             .agg(F.min(F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)).alias("_good"))
             .orderBy(F.xxhash64("_id"), "_id").limit(labelled))
    share = min(1.0, pool / max(1, documents.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("pool")), F.lit(1 << 30)) < int(share * (1 << 30))
    given = materialize(given, "labelled-sample")
    sample = documents.join(F.broadcast(given), documents["doc_id"] == given["_id"], "left").where(F.col("_good").isNotNull() | drawn)
    sample = sample.select("text", *_metadata(documents), F.coalesce("_good", F.lit(-1)).alias("_good"),
                           F.xxhash64("text").alias("_version"))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = {}
        for batch in batches:
            for text, lang, source, n_chars, good, version in batch.itertuples(index=False):
                if version not in rows:
                    length = None if pd.isna(n_chars) else n_chars
                    rows[version] = text_features(text), metadata_features(lang, source, length), good
        order = sorted(rows)  # equal texts count once, in an order that does not hang on the files
        known, free = ([rows[v] for v in order if (rows[v][2] >= 0) == side] for side in (True, False))
        found = co_train([[r[i] for r in known] for i in (0, 1)], np.array([r[2] for r in known], float),
                         [[r[i] for r in free] for i in (0, 1)], rounds) if known else None
        yield pd.DataFrame({"model": [zlib.compress(pickle.dumps(found))]})

    # a shuffle, as coalesce would have the fitting task read the whole table
    gathered = sample.repartition(1).sortWithinPartitions(
        "_version", F.col("_good") < 0, "_good", *(f"_{c}" for c in METADATA))
    stored = materialize(gathered.mapInPandas(learn, "model binary"), "quality-model")
    row = stored.first()
    return bytes(row["model"]) if row else None


def score_batch(model: tuple | None, texts: list, metadata: list[list]) -> np.ndarray:
    """Columns score, text_score and metadata_score: probabilities of a good document."""
    if model is None:
        return np.full((len(texts), 3), 0.5)
    (by_text, by_metadata), prior = model
    first = by_text.logits([text_features(t) for t in texts])
    second = by_metadata.logits([metadata_features(*m) for m in zip(*metadata)])
    return _sigmoid(np.stack((first + second - prior, first, second), axis=1))


def _scored(documents: DataFrame, model: bytes | None, make, schema) -> DataFrame:
    """Run ``make(batch, scores)`` over all documents with their metadata columns last."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pickle.loads(zlib.decompress(sent.value)) if sent.value else None
        for batch in batches:
            last = batch.num_columns - len(METADATA)
            scores = score_batch(held, batch.column(at).to_pylist(),
                                 [batch.column(last + i).to_pylist() for i in range(len(METADATA))])
            yield make(batch, scores)

    return documents.select("*", *_metadata(documents)).mapInArrow(run, schema)


def score_documents(documents: DataFrame, labels: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """One row per document: doc_id, score, text_score, metadata_score and kept."""
    def make(batch: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(scores[:, i]) for i in range(3)), pa.array(scores[:, 0] >= least)],
            names=["doc_id", "score", "text_score", "metadata_score", "kept"])

    needed = [c for c in documents.columns if c in ("text", *METADATA)]
    return _scored(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), *needed),
                   fit(documents, labels, **options), make,
                   "doc_id bigint, score double, text_score double, metadata_score double, kept boolean")


def good_documents(documents: DataFrame, labels: DataFrame, least: float = 0.5, **options) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    count = len(documents.columns)

    def make(batch: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        kept = pa.RecordBatch.from_arrays(batch.columns[:count], names=batch.schema.names[:count])
        return kept.filter(pa.array(scores[:, 0] >= least))

    return _scored(documents, fit(documents, labels, **options), make, documents.schema)
