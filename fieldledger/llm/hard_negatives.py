"""Hard negatives for contrastive training, found through packed R-trees.

A hard negative of an anchor and one of its positives has another label and scores close to the
positive, but not so close that its label is in doubt. Scores are inner products.

The vectors are cut into slabs along one coordinate. Each slab becomes an R-tree packed by
sort-tile-recursive: vectors are sorted by one coordinate, cut into tiles, and each tile is sorted and cut
again by the next. The bounding box of a node limits each coordinate, and so the inner product with
an anchor. A search opens nodes from the most promising one down and skips those whose scores all
lie outside the wanted window or below the worst of the answers so far. The answers from all slabs merge
in Spark. Anchors come in blocks, so no task holds more than one slab and one block.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldledger.llm.ranges import with_range
from fieldledger.operators.common import materialize

# Vectors of one tree and anchors of one block.
TREE_ROWS = 8192
BLOCK_ANCHORS = 2048
LEAF_ROWS = 128
FANOUT = 8
# Coordinates that the vectors of a tree are tiled by.
TILED = 3

_LARGEST = (1 << 63) - 1
_FOUND = "anchor bigint, place int, positive bigint, positive_score bigint, found bigint, score bigint"


def tiled(points: np.ndarray, rows: np.ndarray, coordinates: list[int], leaf: int) -> np.ndarray:
    """``rows`` in an order in which each run of ``leaf`` rows lies close together."""
    leaves = math.ceil(len(rows) / leaf)
    if leaves < 2 or not coordinates:
        return rows
    rows = rows[np.argsort(points[rows, coordinates[0]], kind="stable")]
    tile = math.ceil(leaves / math.ceil(leaves ** (1 / len(coordinates)))) * leaf
    return np.concatenate([tiled(points, rows[i:i + tile], coordinates[1:], leaf) for i in range(0, len(rows), tile)])


@dataclass
class Level:
    """Boxes of the nodes of one level, and the lowest key in each."""

    low: np.ndarray
    high: np.ndarray
    keys: np.ndarray

    def grouped(self, n: int) -> Level:
        at = np.arange(0, len(self.keys), n)
        return Level(np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at),
                     np.minimum.reduceat(self.keys, at))


@dataclass
class Wanted:
    """Answers to one question: the best rows with scores from ``least`` to ``most``."""

    least: float
    most: float
    best: list[tuple[float, int]]

    def misses(self, low: float, high: float, key: int, k: int) -> bool:
        """Whether no row with a score from ``low`` to ``high`` and no lower key than ``key`` can be an answer."""
        return high < self.least or low > self.most or (
            len(self.best) == k and (min(high, self.most), -key) <= self.best[-1])

    def add(self, scores: np.ndarray, keys: np.ndarray, k: int) -> None:
        fits = (scores >= self.least) & (scores <= self.most)
        if len(self.best) == k:
            fits &= scores >= self.best[-1][0]
        scores, keys = scores[fits], keys[fits]
        if len(scores) > k:
            top = scores >= np.partition(scores, -k)[-k]
            scores, keys = scores[top], keys[top]
        if len(scores):
            self.best = heapq.nlargest(k, self.best + list(zip(scores.tolist(), (-keys).tolist())))


class Tree:
    """A packed R-tree over the vectors of one slab."""

    def __init__(self, points: np.ndarray, keys: np.ndarray, labels: np.ndarray, leaf: int = LEAF_ROWS):
        spread = np.argsort(-points.var(axis=0), kind="stable")[:TILED].tolist() if points.shape[1] else []
        order = tiled(points, np.arange(len(points)), spread, leaf)
        self.points, self.keys, self.labels, self.leaf = points[order], keys[order], labels[order], leaf
        self.levels = [Level(self.points, self.points, self.keys).grouped(leaf)]
        while len(self.levels[-1].keys) > FANOUT:
            self.levels.append(self.levels[-1].grouped(FANOUT))

    def search(self, point: np.ndarray, label, same_label: bool, but: int, wanted: list[Wanted], k: int) -> None:
        """Add the ``k`` best rows to each of ``wanted``: highest scores first, then lowest keys. Only rows
        of the anchor's label count, or only those of others; the row with key ``but`` never does.

        Leaves are read in runs that double in length: where boxes tell little, most leaves have to be read and few
        runs do it; where they tell much, the search ends after about twice the leaves it needs."""
        up, down = np.maximum(point, 0), np.minimum(point, 0)
        queue: list[tuple[float, int, int, float, int]] = []

        def enter(level: int, first: int, last: int) -> None:
            boxes = self.levels[level]
            low, high = boxes.low[first:last], boxes.high[first:last]
            least, most = low @ up + high @ down, high @ up + low @ down
            for i, (a, b, key) in enumerate(zip(least.tolist(), most.tolist(), boxes.keys[first:last].tolist())):
                heapq.heappush(queue, (-b, key, level, a, first + i))

        top = len(self.levels) - 1
        enter(top, 0, len(self.levels[top].keys))
        run: list[int] = []
        longest = 1
        while queue or run:
            if queue and len(run) < longest:
                high, key, level, low, node = heapq.heappop(queue)
                if all(w.misses(low, -high, key, k) for w in wanted):
                    continue
                if level:
                    enter(level - 1, node * FANOUT, (node + 1) * FANOUT)
                else:
                    run.append(node)
                continue
            leaves = [slice(node * self.leaf, (node + 1) * self.leaf) for node in run]
            labels, keys = (np.concatenate([column[rows] for rows in leaves]) for column in (self.labels, self.keys))
            fits = ((labels == label) == same_label) & (keys != but)
            scores, keys = np.concatenate([self.points[rows] @ point for rows in leaves])[fits], keys[fits]
            for w in wanted:
                w.add(scores, keys, k)
            run, longest = [], 2 * longest


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    """Vectors of one length, rounded down, as the rows of a matrix."""
    return np.floor(column.combine_chunks().flatten().to_numpy(zero_copy_only=False)).reshape(rows, -1)


def _searched(k: int, same_label: bool, least_percent: int, most_percent: int):
    def searched(_: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """Answers of one slab to the questions of one block of anchors."""
        out: list[tuple] = []
        if len(rows) and len(anchors):
            labels = rows["label"].to_numpy(zero_copy_only=False)
            tree = Tree(_matrix(rows["point"], len(rows)), rows["key"].to_numpy(), labels)
            points = _matrix(anchors["own_point"], len(anchors))
            for anchor, label, positives, point in zip(
                    *(anchors[c].to_pylist() for c in ("anchor", "own_label", "positives")), points):
                if same_label:
                    asked = [(None, None, None)]
                    wanted = [Wanted(-math.inf, math.inf, [])]
                else:
                    asked = [(p["place"], p["found"], p["score"]) for p in positives]
                    wanted = [Wanted(-(-least_percent * s // 100), most_percent * s // 100, []) for _, _, s in asked]
                tree.search(point, label, same_label, anchor, wanted, k)
                out += [(anchor, *question, -key, int(max(-_LARGEST, min(_LARGEST, score))))
                        for question, w in zip(asked, wanted) for score, key in w.best]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 6, kinds)],
                        names=["anchor", "place", "positive", "positive_score", "found", "score"])
    return searched


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: int = 256, tree_rows: int = TREE_ROWS) -> DataFrame:
    """Hard negatives of every anchor and positive.

    Anchors are the rows of which the condition ``is_anchor`` is true. An anchor's positives are the
    ``positives`` rows of its label with the highest scores. For each, up to ``negatives`` rows of other labels
    come back, by falling score, whose score is from ``least_percent`` to ``most_percent`` of the positive's.
    At equal scores the lower key comes first. The result is exact: the trees only save work.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers that don't depend on
    the order of summation (exact below 2**53; those beyond 64 bits count as the largest that fit). Rows without
    key, label or vector, and those with a missing or infinite component, take no part. Vectors are compared with
    those of equal length only. An anchor stored more than once counts once; other repeated rows each count.
    Anchors without positives, and positives without negatives, give no row. Other columns are ignored.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    rows = vectors.select(
        F.col(key).cast("long").alias("key"), F.col(label).alias("label"), scaled.alias("point"),
        F.size(vector).alias("width"), is_anchor.alias("is_anchor")).filter(
        F.col("key").isNotNull() & F.col("label").isNotNull() & F.col("point").isNotNull()
        & F.forall("point", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))))
    # Equal values of the first coordinate are spread by the key, so that no slab grows with them.
    spread = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / (1 << 20)
    placed = rows.withColumn("order", F.coalesce(F.get("point", F.lit(0)), F.lit(0.0)) + spread)
    asked = materialize(rows.filter("is_anchor").groupBy("key").agg(
        F.min(F.struct("label", "width", "point")).alias("row")).select(
            F.col("key").alias("anchor"), F.col("row.label").alias("own_label"), F.col("row.width").alias("own_width"),
            F.col("row.point").alias("own_point")))
    slabs = max(1, math.ceil(rows.count() / tree_rows))
    blocks = max(1, math.ceil(asked.count() / BLOCK_ANCHORS))
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    each_slab = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slabs - 1).cast("long"))).alias("own_slab")
    trees = (with_range(placed, "order", slabs, "slab").select("slab", "width", "key", "label", "point", each_block)
             .groupBy("slab", "block", "width"))
    own_block = F.pmod(F.xxhash64("anchor"), F.lit(blocks)).cast("int").alias("own_block")

    def answers(questions: DataFrame, k: int, same_label: bool, *by: str) -> DataFrame:
        found = trees.cogroup(questions.select(each_slab, own_block, *asked.columns, "positives")
                              .groupBy("own_slab", "own_block", "own_width")).applyInArrow(
            _searched(k, same_label, least_percent, most_percent), _FOUND)
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "found"))
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    kind = "array<struct<place: int, found: bigint, score: bigint>>"
    near = answers(asked.withColumn("positives", F.lit(None).cast(kind)), positives, True, "anchor")
    pairs = near.groupBy("anchor").agg(
        F.collect_list(F.struct(F.col("rank").alias("place"), "found", "score")).alias("positives"))
    return answers(asked.join(pairs, "anchor"), negatives, False, "anchor", "place").select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
