"""Hard negatives: for an anchor and a row like it, the most similar rows of other labels.

Similarity is the inner product of whole-number vectors.  An anchor's
positives are its most similar rows of the same label.  The negatives of a
positive are the most similar rows of other labels whose score lies in a window
below the positive's, so that they are hard but not likely to be mislabelled.

All vectors lie in a multiway hyperplane tree: each node has some split
points, and a vector goes to the nearest one.  For every split point, a node
knows the range of distances to the vectors below each of its siblings.  An
anchor's own distances to the split points and its window of scores then rule
out siblings whose ranges the window's annulus does not meet.  The leaves that
remain are compared exactly, so results equal those of comparing everything.
The split points come from a bounded sample; the tree holds every row.

Anchors are the given queries.  They pass over the tree's rows in blocks of
bounded size, and each task keeps only the best rows per anchor; its worst
kept score narrows the window for the leaves that follow.

Rows without an id, a label or a vector, and vectors with a missing or
non-finite component, take no part.  Of rows that repeat an id, the one with
the greatest label and vector counts.  Shorter vectors are continued with
zeros.  Ties go to the smaller id.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagegate.functions.ranking import with_position
from stagegate.session import materialize

SAMPLE_ROWS = 8192
WAYS = 16
ANCHOR_BLOCK = 8192
PAIRS_AT_ONCE = 1 << 22
LIMIT = float(1 << 62)
FOUND = "anchor_id bigint, slot int, id bigint, score bigint"


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors of whole numbers as the rows of a matrix, shorter ones continued with zeros."""
    lengths = np.diff(np.asarray(vectors.offsets))
    width = int(lengths.max(initial=0)) if width is None else width
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return matrix


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two whole-number matrices.

    No partial sum exceeds the product of the norms, so floating-point numbers
    that hold it exactly are as good as whole ones, and faster.  Products
    beyond 64 bits stop at the ends of that range.
    """
    most = np.sqrt((a.astype(float) ** 2).sum(1).max(initial=0) * (b.astype(float) ** 2).sum(1).max(initial=0))
    if most < 1 << 52:
        kind = np.float32 if most < 1 << 23 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    ends = np.iinfo(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, ends.min, ends.max).astype(np.int64)


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    rows, points = rows.astype(float), points.astype(float)
    squares = (rows ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    """Split points per node and the way from the root to every leaf."""

    def __init__(self, sample: np.ndarray, ways: int = WAYS):
        self.width, self.ways = sample.shape[1], ways
        self.points: list[np.ndarray] = []
        self.below: list[list[tuple[bool, int]]] = []  # per node and way: is it a leaf, and its number
        self.paths: list[list[tuple[int, int]]] = []
        self.ranges: dict[tuple[int, int], tuple[np.ndarray, np.ndarray, float, float]] = {}
        self._grow(sample, [])

    def _grow(self, sample: np.ndarray, path: list[tuple[int, int]]) -> tuple[bool, int]:
        chosen = sample[:1]
        if len(sample) >= 2 * self.ways:
            away = _distances(sample, chosen)[:, 0]
            while len(chosen) < self.ways and away.max() > 0:
                chosen = np.concatenate((chosen, sample[away.argmax()][None]))
                away = np.minimum(away, _distances(sample, chosen[-1:])[:, 0])
        if len(chosen) < 2:
            self.paths.append(path)
            return True, len(self.paths) - 1
        node = len(self.points)
        self.points.append(chosen)
        self.below.append([])
        nearest = _distances(sample, chosen).argmin(1)
        for way in range(len(chosen)):
            self.below[node].append(self._grow(sample[nearest == way], path + [(node, way)]))
        return False, node

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of every row: at each node, on to the nearest split point."""
        leaf = np.zeros(len(rows), np.int64)
        open_nodes = [(0, np.arange(len(rows)))] if self.points else []
        while open_nodes:
            node, members = open_nodes.pop()
            nearest = _distances(rows[members], self.points[node]).argmin(1)
            for way, (is_leaf, number) in enumerate(self.below[node]):
                there = members[nearest == way]
                if is_leaf:
                    leaf[there] = number
                elif len(there):
                    open_nodes.append((number, there))
        return leaf

    def scores(self, leaf: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Between which scores every row of a leaf lies, per anchor."""
        squares = (anchors.astype(float) ** 2).sum(1)
        low, high = np.full(len(anchors), -np.inf), np.full(len(anchors), np.inf)
        for step in self.paths[leaf]:
            nearest, farthest, least, most = self.ranges[step]
            own = _distances(anchors, self.points[step[0]])
            close = np.maximum(np.maximum(nearest - own, own - farthest), 0).max(1)
            far = (own + farthest).min(1)
            high = np.minimum(high, (squares + most - close ** 2) / 2)
            low = np.maximum(low, (squares + least - far ** 2) / 2)
        slack = 1 + 1e-9 * (squares + max((self.ranges[s][3] for s in self.paths[leaf]), default=0))
        return low - slack, high + slack


class Best:
    """The first ``count`` rows found so far for each slot, and the score a further row must reach."""

    def __init__(self, slots: int, count: int):
        self.count, self.least = count, np.full(slots, np.iinfo(np.int64).min)
        self.slot = self.score = self.id = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        slot, score = np.concatenate((self.slot, slot)), np.concatenate((self.score, score))
        row_id = np.concatenate((self.id, row_id))
        order = np.lexsort((row_id, ~score, slot))  # ~score falls as the score rises, and never overflows
        slot, score, row_id = slot[order], score[order], row_id[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = place < self.count
        self.slot, self.score, self.id = slot[kept], score[kept], row_id[kept]
        last = place == self.count - 1
        self.least[slot[last]] = score[last]


def _search(tree_rows: DataFrame, tree: Tree, anchors: pa.Table, count: int, same_label: bool) -> DataFrame:
    """The first rows per anchor and window of scores, as far as each task sees them."""
    ids, labels = np.asarray(anchors["id"]), np.asarray(anchors["label"])
    vectors = _matrix(anchors["vector"].combine_chunks(), tree.width)
    lows, highs = (np.stack(anchors[c].to_pylist()).astype(np.int64) for c in ("lows", "highs"))
    windows = lows.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, bounds = Best(len(ids) * windows, count), {}
        for batch in batches:
            leaf, row_ids, row_labels = (np.asarray(batch.column(c)) for c in ("leaf", "id", "label"))
            rows = _matrix(batch.column("vector"), tree.width)
            for number in np.unique(leaf).tolist():
                if number not in bounds:
                    bounds = {number: tree.scores(number, vectors)}  # rows come leaf by leaf
                least, most = bounds[number]
                floor = np.maximum(lows, best.least.reshape(lows.shape))
                meets = ((floor <= most[:, None]) & (highs >= least[:, None]) & (floor <= highs)).any(1)
                asking, there = np.flatnonzero(meets), np.flatnonzero(leaf == number)
                step = max(1, PAIRS_AT_ONCE // len(there))
                for some in (asking[at:at + step] for at in range(0, len(asking), step)):
                    score = products(vectors[some], rows[there])
                    fits = (labels[some][:, None] == row_labels[there]) == same_label
                    fits &= ids[some][:, None] != row_ids[there]
                    for window in range(windows):
                        low = np.maximum(lows[some, window], best.least[some * windows + window])
                        a, r = np.nonzero(fits & (score >= low[:, None]) & (score <= highs[some, window][:, None]))
                        if len(a):
                            best.add(some[a] * windows + window, score[a, r], row_ids[there[r]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[best.slot // windows]), pa.array((best.slot % windows).astype(np.int32)),
             pa.array(best.id), pa.array(best.score)], ["anchor_id", "slot", "id", "score"])

    return tree_rows.mapInArrow(run, FOUND)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def whole_vectors(vectors: Column, steps: int = 256) -> Column:
    """Vectors of fractions as whole numbers of 1/``steps``; null for those with a missing or non-finite component."""
    finite = F.forall(vectors, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vectors, lambda x: F.floor(x.cast("double") * steps).cast("bigint")))


def build_tree(rows: DataFrame) -> tuple[DataFrame, Tree]:
    """All rows (id, label, vector) with their leaf, stored leaf by leaf, and the tree with its ranges."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    tree = Tree(_matrix(sample["vector"].combine_chunks(), width))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaves(_matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "label", "vector", "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, matrix = np.asarray(batch.column("leaf")), _matrix(batch.column("vector"), width)
            out = []
            for number in np.unique(leaf).tolist():
                there = matrix[leaf == number]
                squares = (there.astype(float) ** 2).sum(1)
                for node, way in tree.paths[number]:
                    away = _distances(there, tree.points[node])
                    out += [(node, way, at, a, b, squares.min(), squares.max())
                            for at, (a, b) in enumerate(zip(away.min(0), away.max(0)))]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("node", "way", "point", "nearest", "farthest", "least", "most"), r)) for r in out],
                schema=pa.schema([(c, pa.int32()) for c in ("node", "way", "point")]
                                 + [(c, pa.float64()) for c in ("nearest", "farthest", "least", "most")]))

    stored = materialize(rows.mapInArrow(place, "id bigint, label bigint, vector array<bigint>, leaf bigint")
                         .repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id"), "vector-tree")
    ranges = (stored.mapInArrow(measure, "node int, way int, point int, nearest double, farthest double, "
                                         "least double, most double")
              .groupBy("node", "way", "point")
              .agg(F.min("nearest"), F.max("farthest"), F.min("least"), F.max("most")).orderBy("node", "way", "point"))
    # one row per sibling and split point of a tree grown from a bounded sample
    table = np.array([tuple(r) for r in ranges.collect()]).reshape(-1, 7)
    for step in {(int(n), int(w)) for n, w in table[:, :2]}:
        own = table[(table[:, 0] == step[0]) & (table[:, 1] == step[1])]
        tree.ranges[step] = own[:, 3], own[:, 4], own[0, 5], own[0, 6]
    return stored, tree


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80,
         high: int = 100) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` holds id, label (whole numbers) and vector (array of whole
    numbers); ``is_anchor`` selects the anchors among its rows.  A negative scores
    between ``low`` and ``high`` percent of its positive.
    """
    usable = vectors.where("id is not null and label is not null and vector is not null "
                           "and not exists(vector, x -> x is null)")
    rows = usable.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select(
        "id", "row.label", "row.vector")
    stored, tree = build_tree(materialize(rows, "vectors"))
    ends = np.iinfo(np.int64)
    anchors = materialize(with_position(stored.where(is_anchor).select("id", "label", "vector"), F.col("id"),
                                        kind="bigint"), "anchors")
    blocks = -(-(anchors.agg(F.max("rank")).first()[0] or 0) // ANCHOR_BLOCK)
    results = []
    for block in range(blocks):
        some = anchors.where(F.floor((F.col("rank") - 1) / ANCHOR_BLOCK) == block).drop("rank")
        every = some.withColumns({"lows": F.array(F.lit(int(ends.min))), "highs": F.array(F.lit(int(ends.max)))})
        liked = materialize(_ranked(_search(stored, tree, every.toArrow(), positives, True), positives), "positives")
        # as whole numbers: low * positive <= 100 * negative <= high * positive
        slots = F.transform(F.sequence(F.lit(1), F.lit(positives)), lambda at: F.try_element_at("scores", at))
        wide = "decimal(20,0)"
        windows = (liked.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
                   .select("anchor_id", slots.alias("scores")).select(
            "anchor_id",
            F.transform("scores", lambda s: F.coalesce(F.ceil(s.cast(wide) * low / 100).cast("bigint"),
                                                       F.lit(int(ends.max)))).alias("lows"),
            F.transform("scores", lambda s: F.coalesce(F.floor(s.cast(wide) * high / 100).cast("bigint"),
                                                       F.lit(int(ends.min)))).alias("highs")))
        asked = some.join(windows, some["id"] == windows["anchor_id"]).drop("anchor_id").toArrow()
        if not asked.num_rows:
            continue
        hard = _ranked(_search(stored, tree, asked, negatives, False), negatives)
        liked = liked.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
                             F.col("score").alias("positive_score"))
        results.append(materialize(hard.join(liked, ["anchor_id", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    if not results:
        return vectors.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, "
                                                        "negative_id bigint, positive_score bigint, negative_score bigint")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
