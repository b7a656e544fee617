"""Hard negatives: vectors of another class that are almost as close to an anchor as its positives.

All vectors are indexed in a multiway hyperplane tree. Each node has a few split points;
a vector belongs to the nearest one and goes down its branch. A split point also stores
the range of its distances to the vectors of every sibling branch. Searches ask for inner
products within a window. Vectors are given one more component that makes them equally
long, so that a window of inner products is a ring of distances around the anchor; a
branch whose stored range cannot meet the ring is left out. What remains is compared
exactly, so the tree never changes a result.

The split points come from a bounded sample of the vectors; every vector is indexed, and
the stored ranges cover all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from quarry.llm.scratch import written

# vectors that the split points are chosen from, branches of a node, and sampled vectors below which a branch is a leaf
SAMPLE_ROWS = 4_096
BRANCHES = 8
LEAF_SAMPLE = 256
# vectors of a leaf, and anchors, that are compared in one task at a time
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 4_096
# one in so many vectors is searched first, to learn what a result must reach
FIRST_LOOK = 16
EVERYTHING = float(1 << 62)

VECTORS = "vec_id long, label long, vector array<long>"
RESULTS = "anchor_id long, search long, vec_id long, score long"


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing components are 0. Inner products stay exact below 2**53."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


@dataclass
class SplitNode:
    """Split points (all brought to the same length), their branches, and ``low``/``high`` [point, branch] distance ranges."""

    points: np.ndarray
    branches: list
    number: int
    low: np.ndarray = field(default=None)
    high: np.ndarray = field(default=None)


@dataclass
class HyperplaneTree:
    """The tree over vectors of ``width`` components that are at most ``length`` long."""

    width: int
    length: float
    root: SplitNode | int
    nodes: list[SplitNode]
    leaves: int

    @classmethod
    def fit(cls, sample: np.ndarray, length: float) -> HyperplaneTree:
        tree = cls(sample.shape[1], length, 0, [], 0)
        tree.root = tree._grow(tree.lifted(sample), np.random.default_rng(5))
        return tree

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component, which makes them all equally long."""
        rest = self.length**2 - (vectors**2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(rest.clip(0))])

    def _grow(self, sample: np.ndarray, rng) -> SplitNode | int:
        points = np.unique(sample, axis=0)
        if len(sample) <= LEAF_SAMPLE or len(points) < 2:
            self.leaves += 1
            return self.leaves - 1
        # each next split point is far from all before it
        chosen = [int(rng.integers(len(points)))]
        nearest = distances(points, points[chosen]).ravel()
        while len(chosen) < min(BRANCHES, len(points)):
            chosen.append(int(np.argmax(nearest)))
            nearest = np.minimum(nearest, distances(points, points[chosen[-1:]]).ravel())
        node = SplitNode(points[chosen], [], len(self.nodes))
        self.nodes.append(node)
        at = distances(sample, node.points).argmin(axis=1)
        node.branches = [self._grow(sample[at == k], rng) for k in range(len(chosen))]
        return node

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float, float]]]:
        """The leaf of each vector, and the distance ranges that these vectors add: node, point, branch, low, high."""
        leaf, ranges = np.zeros(len(vectors), np.int64), []

        def down(node: SplitNode | int, rows: np.ndarray, at: np.ndarray) -> None:
            if isinstance(node, int):
                leaf[at] = node
                return
            far = distances(rows, node.points)
            nearest = far.argmin(axis=1)
            for k, branch in enumerate(node.branches):
                if (mine := nearest == k).any():
                    ranges.extend((node.number, i, k, float(d.min()), float(d.max())) for i, d in enumerate(far[mine].T))
                    down(branch, rows[mine], at[mine])

        if len(vectors):
            down(self.root, self.lifted(vectors), np.arange(len(vectors)))
        return leaf, ranges

    def set_ranges(self, ranges) -> None:
        for node in self.nodes:
            node.low = np.full((len(node.points), len(node.points)), np.inf)
            node.high = np.full_like(node.low, -np.inf)
        for node, point, branch, low, high in ranges:
            self.nodes[node].low[point, branch], self.nodes[node].high[point, branch] = low, high

    def reached(self, anchor: np.ndarray, low: float, high: float) -> list[int]:
        """The leaves that may hold vectors whose inner product with ``anchor`` lies in the window."""
        both = (anchor**2).sum() + self.length**2
        inner, outer = np.sqrt(max(0.0, both - 2 * high)), np.sqrt(max(0.0, both - 2 * low))
        slack, found, open_ = 1e-6 * np.sqrt(both) + 1e-6, [], [self.root]
        anchor = np.append(anchor, 0.0)
        while open_:
            node = open_.pop()
            if isinstance(node, int):
                found.append(node)
                continue
            far = distances(anchor[None], node.points)[0][:, None]
            nearest, farthest = np.maximum(far - outer, inner - far) - slack, far + outer + slack
            may = ((node.high >= nearest) & (node.low <= farthest)).all(axis=0)
            open_.extend(branch for branch, m in zip(node.branches, may) if m)
        return found


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)[None] - 2 * rows @ points.T
    return np.sqrt(squares.clip(0))


def quantised(embedding: str = "embedding", scale: int = 256) -> Column:
    """Whole numbers for a vector's components; null if any is missing or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def build_index(vectors: DataFrame) -> tuple[DataFrame, HyperplaneTree] | None:
    """All vectors with their ``leaf``, and the tree; None for an empty table."""
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size = vectors.agg(F.max(squares).alias("square"), F.max(F.size("vector")).alias("width")).first()
    if size["width"] is None:
        return None
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas().sort_values("vec_id")
    tree = HyperplaneTree.fit(_matrix(sample["vector"], size["width"]), float(np.sqrt(size["square"])))
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, _ = shared.value.place(_matrix(batch.column("vector").to_pylist(), shared.value.width))
            yield batch.append_column("leaf", pa.array(leaf))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, ranges = shared.value.place(_matrix(batch.column("vector").to_pylist(), shared.value.width))
            yield pa.RecordBatch.from_pylist([dict(zip(("node", "point", "branch", "low", "high"), r)) for r in ranges], pa.schema([
                ("node", pa.int64()), ("point", pa.int64()), ("branch", pa.int64()), ("low", pa.float64()), ("high", pa.float64())]))

    index = written(vectors.mapInArrow(place, VECTORS + ", leaf long"), "vector-index")
    ranges = vectors.mapInArrow(measure, "node long, point long, branch long, low double, high double").groupBy(
        "node", "point", "branch").agg(F.min("low"), F.max("high"))
    tree.set_ranges(tuple(r) for r in ranges.collect())  # nodes of the sampled tree times branches squared
    return index, tree


def search(index: DataFrame, tree: HyperplaneTree, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The best ``most`` vectors of each search: ``anchor_id``, ``search``, ``vec_id``, ``score``, ``rank``.

    ``anchors`` has ``anchor_id``, ``label``, ``vector`` and ``windows``: an array of ``search`` (a
    number that tells an anchor's searches apart), ``low`` and ``high`` (inner products). Results
    have the anchor's own label, or another one, and are never the anchor itself. Higher inner
    products come first, then smaller ids.
    """
    anchors = written(anchors, "anchors")
    # a share of all vectors shows what the best results reach at least; the rest then only has to offer more
    first = _ranked(_compared(index.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(FIRST_LOOK)) == 0), tree, anchors,
                              same_label, most), most)
    least = written(first.where(F.col("rank") == most).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(
        F.struct("search", "score"))).alias("least")), "least-scores")
    raised = F.transform("windows", lambda w: F.struct(w["search"].alias("search"), F.greatest(
        w["low"], F.coalesce(F.try_element_at("least", w["search"]).cast("double"), w["low"])).alias("low"), w["high"].alias("high")))
    anchors = written(anchors.join(least.hint("merge"), "anchor_id", "left").withColumn("windows", raised).drop("least"), "searches")
    return _ranked(_compared(index, tree, anchors, same_label, most), most)


def _ranked(results: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _compared(index: DataFrame, tree: HyperplaneTree, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The best ``most`` results of each search in every leaf that it reaches, large leaves and many anchors in blocks."""
    shared = index.sparkSession.sparkContext.broadcast(tree)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector").to_pylist(), shared.value.width)
            windows = batch.column("windows").to_pylist()
            leaves = [shared.value.reached(v, min(w["low"] for w in ws), max(w["high"] for w in ws)) if ws else []
                      for v, ws in zip(vectors, windows)]
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int64())))

    def compare(key: tuple, rows: pd.DataFrame, visits: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 4), np.int64)]
        if len(rows) and len(visits):
            rows = rows.sort_values("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            vectors = _matrix(rows["vector"], shared.value.width)
            for k in range(0, len(visits), 256):
                part = visits.iloc[k:k + 256]
                scores = _matrix(part["vector"], shared.value.width) @ vectors.T
                for anchor, label, windows, score in zip(part["anchor_id"], part["label"], part["windows"], scores):
                    fits = ((labels == label) == same_label) & (ids != anchor)
                    for w in windows:
                        at = np.flatnonzero(fits & (score >= w["low"]) & (score <= w["high"]))
                        at = at[np.argsort(-score[at], kind="stable")[:most]]
                        found.append(np.column_stack([np.full(len(at), anchor), np.full(len(at), w["search"]), ids[at],
                                                      score[at].astype(np.int64)]))
        return pd.DataFrame(np.concatenate(found), columns=["anchor_id", "search", "vec_id", "score"])

    blocks = index.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))  # a row for each leaf
    groups = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    rows = index.join(F.broadcast(blocks), "leaf").select("vec_id", "label", "vector", "leaf", F.pmod(
        F.xxhash64("vec_id"), "blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    visits = anchors.mapInArrow(
        route, StructType([*anchors.schema, StructField("leaves", ArrayType(LongType()))])).withColumn(
        "leaf", F.explode("leaves")).drop("leaves").join(F.broadcast(blocks), "leaf")
    visits = visits.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks").withColumn(
        "group", F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int"))
    keys = ["leaf", "block", "group"]
    return rows.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInPandas(compare, RESULTS)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers, see ``quantised``);
    ``is_anchor`` tells by ``vec_id`` or ``label`` which of its rows are anchors. An anchor's
    positives are the ``positives`` closest other vectors of its label by inner product. For
    each of them the ``negatives`` closest vectors of other labels are returned whose score is
    between ``least_percent`` and ``most_percent`` percent of the positive's. Ties go to the
    smaller id. Rows without an id, a label or a vector take no part; of rows that repeat an
    id, the least label and vector does; missing components count as 0. Anchors without
    positives, and positives without negatives, have no row.
    """
    vectors = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").groupBy(
        F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("v"))
    vectors = written(vectors.select("vec_id", "v.*"), "vectors")
    # of equal vectors with one label, no search can return more than the first few
    copies = Window.partitionBy("label", "vector").orderBy("vec_id")
    telling = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives, negatives) + 1)
    built = build_index(written(telling.drop("copy"), "telling-vectors"))
    if built is None:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long,"
                                                        " positive_score long, negative_score long")
    anchors = vectors.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")

    def window(key: Column, low: Column, high: Column) -> Column:
        return F.struct(key.cast("long").alias("search"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(-EVERYTHING), F.lit(EVERYTHING)))
    near = written(search(*built, anchors.withColumn("windows", everything), True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    windows = near.groupBy("anchor_id").agg(F.collect_list(window(
        F.col("positive_id"), score * least_percent / 100, score * most_percent / 100)).alias("windows"))
    far = search(*built, anchors.join(windows.hint("merge"), "anchor_id"), False, negatives)
    found = far.select("anchor_id", F.col("search").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                       F.col("score").alias("negative_score"))
    return found.join(near.hint("merge"), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
