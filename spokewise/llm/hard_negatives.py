"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Every anchor is scored against all rows. Anchors are linked to their nearest anchors by a minimum
spanning tree. What a row scores at an anchor lies within "edge length times norm of the row" of what
it scores at the anchor's parent (Cauchy-Schwarz), so walking down the tree gives each row a range for
each anchor. Only rows whose range reaches into a window that still matters are scored again: above
the weakest positive found so far, or between the bounds that a positive sets for its negatives. The
results are exact.

Anchors are handled in blocks of bounded size, each broadcast to all tasks and forgotten afterwards.
A task returns a few rows per anchor, and Spark merges them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.settings import shared_dir

ANCHORS_PER_BLOCK = 4096
SCALE = 256
# Rows scored at a time; a task holds this many ranges per anchor.
_ROWS = 1024
# Above this share of rows in question, scoring all of them is cheaper than picking them out.
_DENSE = 0.25
_FOUND = "anchor bigint, slot int, vec_id bigint, score bigint"


def usable_points(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the vector as whole numbers ``floor(256 * x)``.

    Rows with a null id, label or vector, or a null or non-finite component, are left out.
    """
    component = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    whole = F.transform(component, lambda x: F.floor(x * SCALE).cast("double"))
    return embeddings.where(usable).select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), whole.alias("point"))


def stacked(points: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros, which changes no inner product."""
    width = max([width, *map(len, points)])
    matrix = np.zeros((len(points), width))
    for row, point in zip(matrix, points, strict=True):
        row[: len(point)] = point
    return matrix


@dataclass
class AnchorTree:
    """Anchors in an order in which each one's parent comes first; ``edge`` is the distance to it."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    parent: np.ndarray
    edge: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> AnchorTree:
    """Minimum spanning tree of the anchors' distances, grown one anchor at a time."""
    n = len(ids)
    norms = (points**2).sum(axis=1)
    distance, nearest = np.full(n, np.inf), np.zeros(n, int)
    left = np.ones(n, bool)
    order, parent, edge, at, new = [], [], [], np.zeros(n, int), 0
    for _ in range(n):
        at[new], left[new] = len(order), False
        order.append(new)
        parent.append(at[nearest[new]])
        edge.append(np.sqrt(max(distance[new], 0.0)) if len(order) > 1 else 0.0)
        to_new = norms + norms[new] - 2 * (points @ points[new])
        closer = left & (to_new < distance)
        distance[closer], nearest[closer] = to_new[closer], new
        new = int(np.argmin(np.where(left, distance, np.inf)))
    order = np.array(order)
    return AnchorTree(ids[order], labels[order], points[order], np.array(parent), np.array(edge))


def scored_in_windows(
    tree: AnchorTree, points: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, rows, exact scores) of the rows that ``wanted(anchor, lowest, highest)`` picks by their ranges."""
    norms = np.linalg.norm(points, axis=1)
    lowest = np.zeros((len(tree.ids), len(points)))
    highest = np.zeros_like(lowest)
    for anchor, (parent, edge) in enumerate(zip(tree.parent, tree.edge, strict=True)):
        if anchor:
            # Half a unit covers rounding: scores are whole numbers.
            reach = norms * (edge * (1 + 1e-9)) + 0.5
            np.subtract(lowest[parent], reach, out=lowest[anchor])
            np.add(highest[parent], reach, out=highest[anchor])
            rows = np.flatnonzero(wanted(anchor, lowest[anchor], highest[anchor]))
        else:  # the root is scored in full
            rows = np.arange(len(points))
        if not len(rows):
            continue
        if len(rows) > _DENSE * len(points):
            scores = points @ tree.points[anchor]
            lowest[anchor] = highest[anchor] = scores
            scores = scores[rows]
        else:
            scores = points[rows] @ tree.points[anchor]
            lowest[anchor, rows] = highest[anchor, rows] = scores
        yield anchor, rows, scores


class Best:
    """The ``size`` best (score, id) pairs per slot; of equal scores the smaller id is better."""

    def __init__(self, slots: int, size: int):
        self.scores = np.full((slots, size), -np.inf)
        self.ids = np.zeros((slots, size), np.int64)

    def weakest(self, slot: int | slice) -> np.ndarray:
        return self.scores[slot, -1]

    def add(self, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        useful = scores >= self.scores[slot, -1]
        if useful.any():
            scores = np.concatenate([self.scores[slot], scores[useful]])
            ids = np.concatenate([self.ids[slot], ids[useful]])
            best = np.lexsort((ids, -scores))[: self.scores.shape[1]]
            self.scores[slot], self.ids[slot] = scores[best], ids[best]

    def rows(self, anchor_of: np.ndarray, slot_of: np.ndarray) -> pd.DataFrame:
        slot, place = np.nonzero(np.isfinite(self.scores))
        return pd.DataFrame({
            "anchor": anchor_of[slot], "slot": slot_of[slot].astype(np.int32),
            "vec_id": self.ids[slot, place], "score": self.scores[slot, place].astype(np.int64),
        })


def find_positives(tree: AnchorTree, batches: Iterator[pd.DataFrame], count: int) -> pd.DataFrame:
    """The task's ``count`` best other rows of each anchor's own label."""
    best = Best(len(tree.ids), count)
    for ids, labels, points in _pieces(batches, tree):
        def wanted(anchor: int, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
            return (highest >= best.weakest(anchor)) & (labels == tree.labels[anchor])

        for anchor, rows, scores in scored_in_windows(tree, points, wanted):
            own = (labels[rows] == tree.labels[anchor]) & (ids[rows] != tree.ids[anchor])
            best.add(anchor, scores[own], ids[rows][own])
    each = np.arange(len(tree.ids))
    return best.rows(each, np.zeros_like(each))


def find_negatives(tree: AnchorTree, positives: np.ndarray, least: int, most: int, batches: Iterator[pd.DataFrame], count: int) -> pd.DataFrame:
    """The task's ``count`` best rows of other labels for each anchor and each of its positives' scores.

    ``positives`` has a row of scores per anchor, NaN where there are fewer.
    """
    slots = positives.shape[1]
    best = Best(len(tree.ids) * slots, count)
    # Whole percentages of a whole score, compared as products so that nothing is rounded.
    floor, ceiling = least * positives, most * positives
    for ids, labels, points in _pieces(batches, tree):
        def wanted(anchor: int, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
            weakest = np.maximum(100 * best.weakest(slice(anchor * slots, (anchor + 1) * slots)), floor[anchor])
            open_windows = weakest <= ceiling[anchor]
            reached = (100 * highest >= weakest[open_windows, None]) & (100 * lowest <= ceiling[anchor][open_windows, None])
            return reached.any(axis=0) & (labels != tree.labels[anchor])

        for anchor, rows, scores in scored_in_windows(tree, points, wanted):
            other = labels[rows] != tree.labels[anchor]
            scores, others = scores[other], ids[rows][other]
            for slot in range(slots):
                inside = (100 * scores >= floor[anchor, slot]) & (100 * scores <= ceiling[anchor, slot])
                best.add(anchor * slots + slot, scores[inside], others[inside])
    each = np.arange(len(tree.ids) * slots)
    return best.rows(each // slots, each % slots)


def _pieces(batches: Iterator[pd.DataFrame], tree: AnchorTree) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    width = tree.points.shape[1]
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            part = batch.iloc[at : at + _ROWS]
            # Components that no anchor has add nothing to a score.
            yield part["vec_id"].to_numpy(), part["label"].to_numpy(), stacked(part["point"], width)[:, :width]


def _merged(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` rows per anchor and slot over all tasks, numbered from 1."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Hard negatives of every anchor and each of its positives, all searched over the whole table.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    ``vec_id``. An anchor's positives are the ``positives`` best other rows of its label. For each,
    the ``negatives`` best rows of other labels follow whose score is between ``least`` and ``most``
    percent of the positive's. Equal scores are ordered by id. Columns: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    Scores are inner products of :func:`usable_points` and must stay below 2^53 / 100. Ids that
    repeat are listed as often as they occur; of anchors with one id, one is used. Tables without
    anchors, or with one label only, give no rows.
    """
    spark = embeddings.sparkSession
    path = f"{shared_dir(spark)}/hard-negatives-{uuid.uuid4().hex[:12]}"
    columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], columns).write.parquet(path)
    points = usable_points(embeddings)
    anchors = points.where(is_anchor).dropDuplicates(["vec_id"]).checkpoint()
    blocks = -(-anchors.count() // ANCHORS_PER_BLOCK)
    for block in range(blocks):
        held = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if len(held):
            _mine_block(points, held, positives, negatives, least, most).write.mode("append").parquet(path)
    return spark.read.schema(columns).parquet(path)


def _mine_block(points: DataFrame, anchors: pd.DataFrame, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    context = points.sparkSession.sparkContext
    anchors = anchors.sort_values("vec_id")
    tree = context.broadcast(spanning_tree(anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), stacked(anchors["point"])))
    found = points.mapInPandas(lambda batches: iter([find_positives(tree.value, batches, positives)]), _FOUND)
    own = _merged(found, positives).select("anchor", (F.col("rank") - 1).alias("slot"), "vec_id", "score").toPandas()
    scores = np.full((len(anchors), positives), np.nan)
    scores[own["anchor"], own["slot"]] = own["score"]
    windows = context.broadcast(scores)
    found = points.mapInPandas(lambda batches: iter([find_negatives(tree.value, windows.value, least, most, batches, negatives)]), _FOUND)
    named = own.assign(anchor_id=tree.value.ids[own["anchor"]]).rename(columns={"vec_id": "positive_id", "score": "positive_score"})
    # As many rows as a block has anchors, times their positives.
    named = F.broadcast(points.sparkSession.createDataFrame(named, "anchor bigint, slot int, positive_id bigint, positive_score bigint, anchor_id bigint"))
    best = _merged(found, negatives).select("anchor", "slot", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.join(named, ["anchor", "slot"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
