"""Hard negatives from packed R-trees.

For each anchor a training set needs rows that score almost as high as its
positives, yet carry another label. All rows are dealt into blocks of neighbours, and
each block packs an R-tree by sorting and tiling one coordinate after another.
A box bounds each coordinate, hence each term of the inner product with an
anchor, hence the score of every row in it. A best-first search opens the box
with the highest bound next. It skips boxes whose scores lie outside the wanted
window and stops where no box can reach the k-th best row found.

Anchors meet every block, in groups of bounded size, so no task holds all
anchors or all rows. What blocks find is merged afterwards.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.sequence import with_row_position

POSITIVES = 5
NEGATIVES = 5
# A negative scores from 80 to 100 hundredths of its positive.
LOW, HIGH = 80, 100
BLOCK_ROWS = 2048
GROUP_ANCHORS = 16384
LEAF_ROWS = 64
FANOUT = 8
_EXACT = 1 << 53
_FAR = 1 << 62


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows, filled up with zeros to equal length."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(1, sizes.max(initial=1))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both with as many columns as the wider one, as numbers that multiply without rounding."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    top = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * width
    return (a.astype(float), b.astype(float)) if top < _EXACT else (a, b)


class PackedTree:
    """R-tree over the rows of a matrix: ``order`` lists them leaf by leaf, and
    every level above holds boxes of :data:`FANOUT` boxes of the one below."""

    def __init__(self, rows: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = self._tile(rows, np.arange(len(rows)), list(np.argsort(-np.ptp(rows, 0), kind="stable")), leaf_rows)
        self.leaf_rows = leaf_rows
        edges = np.arange(0, len(rows), leaf_rows)
        low, high = (f.reduceat(rows[self.order], edges) for f in (np.minimum, np.maximum))
        self.levels = [(low, high)]
        while len(low) > 1:
            edges = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, edges), np.maximum.reduceat(high, edges)
            self.levels.append((low, high))

    def _tile(self, rows: np.ndarray, at: np.ndarray, coordinates: list[int], leaf_rows: int) -> np.ndarray:
        """Sorts by the first coordinate, cuts into slabs of whole leaves and tiles each by the next."""
        leaves = -(-len(at) // leaf_rows)
        if leaves <= 1 or not coordinates:
            return at
        at = at[np.argsort(rows[at, coordinates[0]], kind="stable")]
        slabs = max(2, round(leaves ** (1 / len(coordinates))))
        step = -(-leaves // slabs) * leaf_rows
        return np.concatenate([self._tile(rows, at[i:i + step], coordinates[1:], leaf_rows)
                               for i in range(0, len(at), step)])

    def bounds(self, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level, the least and greatest score that a row in each box can have with each query."""
        plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
        return [(plus @ low.T + minus @ high.T, plus @ high.T + minus @ low.T) for low, high in self.levels]


def _search(bounds: list, query: int, leaf: Callable[[int], tuple[np.ndarray, np.ndarray]], k: int,
            low: int = -_FAR, high: int = _FAR) -> list[tuple[int, int]]:
    """The ``k`` best ``(score, -id)`` with a score from ``low`` to ``high``, ties by smaller id.

    ``leaf`` gives the scores and ids of the eligible rows of a leaf."""
    best: list[tuple[int, int]] = []
    top = len(bounds) - 1
    queue = [(-bounds[top][1][query, 0], top, 0)]
    while queue:
        reach, level, box = heapq.heappop(queue)
        if -reach < low or len(best) == k and -reach < best[0][0]:
            break  # nor can any other box in the queue
        if bounds[level][0][query, box] > high:
            continue
        if level:
            for child in range(box * FANOUT, min((box + 1) * FANOUT, bounds[level - 1][1].shape[1])):
                heapq.heappush(queue, (-bounds[level - 1][1][query, child], level - 1, child))
            continue
        scores, ids = leaf(box)
        fit = (scores >= low) & (scores <= high)
        if len(best) == k:
            fit &= scores >= best[0][0]
        for found in zip(scores[fit].tolist(), (-ids[fit]).tolist()):
            if len(best) < k:
                heapq.heappush(best, found)
            elif found > best[0]:
                heapq.heapreplace(best, found)
    return best


def _search_block(positives: int, negatives: int):
    """Searches a block's tree for a group of anchors: for positives, or within the windows that positives set."""
    def per_block(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple[int, int | None, int, int]] = []
        if rows.num_rows and anchors.num_rows:
            points, queries = _same_width(_matrix(rows.column("vector")), _matrix(anchors.column("query")))
            tree = PackedTree(points)
            points, size = points[tree.order], tree.leaf_rows
            ids, labels = (rows.column(c).to_numpy()[tree.order] for c in ("id", "label"))
            bounds = tree.bounds(queries)
            windows = anchors.column("windows").to_pylist()
            for at, (anchor, label) in enumerate(zip(*(anchors.column(c).to_pylist() for c in ("anchor", "only")))):
                opened: dict[int, tuple] = {}

                def leaf(box: int) -> tuple[np.ndarray, np.ndarray]:
                    if box not in opened:
                        part = slice(box * size, (box + 1) * size)
                        eligible = (labels[part] != label if windows[at] else
                                    (labels[part] == label) & (ids[part] != anchor))
                        opened[box] = (points[part][eligible] @ queries[at]).astype(np.int64), ids[part][eligible]
                    return opened[box]

                if windows[at] is None:
                    found += [(anchor, None, score, -i) for score, i in _search(bounds, at, leaf, positives)]
                for window in windows[at] or []:
                    found += [(anchor, window["positive_id"], score, -i) for score, i in
                              _search(bounds, at, leaf, negatives, window["low"], window["high"])]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "score", "id"])

    return per_block


def _in_blocks(rows: DataFrame, anchors: DataFrame, n_blocks: int, n_groups: int, positives: int,
               negatives: int) -> DataFrame:
    """What every block finds for every anchor. Only anchors and rows are copied, never their pairs."""
    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = rows.withColumn("group", each(n_groups)).groupBy("block", "group")
    right = (anchors.withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(n_groups)).cast("int"))
             .withColumn("block", each(n_blocks)).groupBy("block", "group"))
    return left.cogroup(right).applyInArrow(_search_block(positives, negatives),
                                            "anchor_id long, positive_id long, score long, id long")


def _best(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low: int = LOW, high: int = HIGH, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score a little lower.

    ``rows`` has ``id`` (long), ``label`` (int) and ``vector`` (array of whole
    numbers); ``is_anchor`` marks the anchors among them. Scores are inner products;
    higher ones come first, ties by smaller id. An anchor's positives are its first
    rows of the same label. A negative's score lies between ``low`` and ``high``
    hundredths of the positive's. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows with a null in any of the three columns or in the vector take no part. Of
    rows that share an id only the least by label and vector counts. Shorter
    vectors count as filled up with zeros. Other columns are not read.
    """
    valid = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                       & ~F.exists("vector", F.isnull))
    marked = valid.select(F.col("id").cast("long").alias("id"), is_anchor.alias("is_anchor"),
                          F.struct(F.col("label").cast("int").alias("label"),
                                   F.col("vector").cast("array<long>").alias("vector")).alias("row"))
    unique = marked.groupBy("id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
    unique = unique.select("id", "is_anchor", "row.label", "row.vector").checkpoint()
    # Neighbours by the first two coordinates share a block; the id parts equal vectors.
    first, second = (F.get("vector", F.lit(i)) for i in (0, 1))
    placed = with_row_position(unique, F.floor(first / 16), second, "id", name="position")
    placed = placed.withColumn("block", F.floor((F.col("position") - 1) / block_rows).cast("int")).checkpoint()
    n_rows, n_anchors = placed.agg(F.count("*"), F.count_if("is_anchor")).first()
    grid = (max(1, -(-n_rows // block_rows)), max(1, -(-n_anchors // GROUP_ANCHORS)), positives, negatives)
    points, anchors = placed.select("id", "label", "vector", "block"), placed.where("is_anchor")
    anchors = anchors.select(F.col("id").alias("anchor"), F.col("label").alias("only"), F.col("vector").alias("query"))

    no_windows = F.lit(None).cast("array<struct<positive_id:long,low:long,high:long>>")
    near = _best(_in_blocks(points, anchors.withColumn("windows", no_windows), *grid), positives, "anchor_id")
    near = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    score = F.col("positive_score").cast("decimal(20)")  # exact however large
    window = F.struct("positive_id", F.ceil(score * low / 100).cast("long").alias("low"),
                      F.floor(score * high / 100).cast("long").alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("anchor")).agg(F.collect_list(window).alias("windows"))
    found = _in_blocks(points, anchors.join(windows, "anchor"), *grid)
    return (_best(found, negatives, "anchor_id", "positive_id").join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
