"""Hard-negative mining: for each anchor and positive, the closest rows of other labels within a score window.

An anchor's positives are its best-scored rows of the same label. A negative must
score between two shares of the positive's score, so positives ask for
overlapping windows. Their upper limits cut the scores into disjoint slots: each
task keeps the best few rows per anchor and slot, Spark merges these, and the slots
of an anchor joined in falling order answer every window, as the best rows below an
upper limit are the first ones of a suffix.

Anchors are taken in blocks of ``ANCHORS_PER_PASS``, which bounds what is sent to
the executors and held by the driver; each block meets all rows, a stretch at a time.

Defined results: a component counts as floor(256 * x). Rows without an id or label, and rows
whose vector is null or holds a null or non-finite component, take no part. A shorter
vector counts as filled up with zeros. Ties go to the smaller id, equal rows count
once, and an anchor is never its own partner, also not through another row of its id. A score beyond
64 bits counts as the nearest long. Other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.tables import stored

ANCHORS_PER_PASS = 16_384
_SCORES_AT_ONCE = 1 << 21
_LONG = np.iinfo(np.int64)
_FOUND = "anchor int, slot int, score long, vec_id long"


class Vectors(NamedTuple):
    """Rows that take part; ``values`` holds whole numbers as floats, one row per vector."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray


def vectors(batch: pa.RecordBatch | pa.Table) -> Vectors:
    """The usable rows of a batch with the columns vec_id, label and embedding."""
    table = pa.table({c: batch.column(c) for c in ("vec_id", "label", "embedding")}).combine_chunks().drop_null()
    ids, labels = (table.column(c).to_numpy().astype(np.int64) for c in ("vec_id", "label"))
    lists = table.column("embedding").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    flat = np.floor(256 * lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    row = np.repeat(np.arange(len(sizes)), sizes)
    values = np.zeros((len(sizes), int(sizes.max(initial=0))))
    values[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    usable = np.isfinite(values).all(axis=1)
    return Vectors(ids[usable], labels[usable], values[usable])


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all pairs of rows, as 64-bit integers."""
    shared = min(left.shape[1], right.shape[1])
    left, right = left[:, :shared], right[:, :shared]
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * shared
    if largest < 2 ** 53:
        return (left @ right.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(left) @ whole(right).T, _LONG.min, _LONG.max).astype(np.int64)


class Best:
    """The ``keep`` best rows of each cell, by falling score and rising id."""

    def __init__(self, cells: int, keep: int):
        self.keep = keep
        self.cell, self.score, self.ids = (np.zeros(0, np.int64) for _ in range(3))
        self.floor = np.full(cells, _LONG.min)

    def add(self, cell: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        good = score >= self.floor[cell]
        cell, score, ids = (np.concatenate(p) for p in ((self.cell, cell[good]), (self.score, score[good]), (self.ids, ids[good])))
        order = np.lexsort((ids, ~score, cell))  # ~score falls as the score rises, also for the smallest long
        cell, score, ids = cell[order], score[order], ids[order]
        new = np.ones(len(cell), bool)
        new[1:] = (cell[1:] != cell[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        cell, score, ids = cell[new], score[new], ids[new]
        rank = np.arange(len(cell)) - np.searchsorted(cell, cell)
        kept = rank < self.keep
        self.cell, self.score, self.ids = cell[kept], score[kept], ids[kept]
        full = rank == self.keep - 1
        self.floor[cell[full]] = score[full]

    def batch(self, slots: int) -> pa.RecordBatch:
        columns = [pa.array(self.cell // slots, pa.int32()), pa.array(self.cell % slots, pa.int32()),
                   pa.array(self.score), pa.array(self.ids)]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "slot", "score", "vec_id"])


def _stretches(batches: Iterator[pa.RecordBatch], anchors: Vectors) -> Iterator[tuple[Vectors, np.ndarray]]:
    """Stretches of rows with their scores against all anchors."""
    step = max(1, _SCORES_AT_ONCE // max(1, len(anchors.ids)))
    for batch in batches:
        rows = vectors(batch)
        for at in range(0, len(rows.ids), step):
            part = Vectors(*(c[at:at + step] for c in rows))
            yield part, scores(part.values, anchors.values)


def _find_positives(shared, keep: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        best = Best(len(anchors.ids), keep)
        for rows, score in _stretches(batches, anchors):
            row, anchor = np.nonzero((rows.labels[:, None] == anchors.labels) & (rows.ids[:, None] != anchors.ids))
            best.add(anchor, score[row, anchor], rows.ids[row])
        yield best.batch(slots=1)
    return run


def _find_negatives(shared, keep: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per anchor and slot the best rows of other labels; slot 0 is above all windows and stays empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, uppers, lowest = shared.value
        slots = uppers.shape[1] + 1
        best = Best(len(anchors.ids) * slots, keep)
        for rows, score in _stretches(batches, anchors):
            slot = np.zeros(score.shape, np.int8)
            for upper in uppers.T:
                slot += score <= upper
            row, anchor = np.nonzero((slot > 0) & (score >= lowest) & (rows.labels[:, None] != anchors.labels))
            best.add(anchor * slots + slot[row, anchor], score[row, anchor], rows.ids[row])
        yield best.batch(slots)
    return run


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= keep).drop("place").distinct()


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
         anchors_per_pass: int = ANCHORS_PER_PASS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` of each anchor's hard negatives.

    ``rows`` has the columns vec_id, embedding and label. For each of an anchor's best ``positives``
    rows of its own label, the best ``negatives`` rows of other labels are returned whose
    score lies between the two percentages ``window`` of the positive's, limits included.
    """
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    anchors = stored(rows.where(is_anchor).distinct(), "anchors")
    passes = max(1, math.ceil(anchors.count() / anchors_per_pass))
    if passes > 1:
        anchors = stored(anchors.repartition(passes).withColumn("pass", F.spark_partition_id()), "anchor-passes")
    out = None
    for number in range(passes):
        block = anchors.where(F.col("pass") == number) if passes > 1 else anchors
        found = _mine_block(rows, vectors(block.toArrow()), positives, negatives, window)
        found = stored(found, "hard-negatives") if passes > 1 else found
        out = found if out is None else out.unionAll(found)
    return out


def _mine_block(rows: DataFrame, anchors: Vectors, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    spark = rows.sparkSession
    share = spark.sparkContext.broadcast
    near = _ranked(rows.mapInArrow(_find_positives(share(anchors), positives), _FOUND), positives).toArrow()
    asked = sorted((a, -s, i) for a, s, i in zip(*(near.column(c).to_pylist() for c in ("anchor", "score", "vec_id"))))
    uppers = np.full((len(anchors.ids), positives), _LONG.min)
    lowest = np.full(len(anchors.ids), _LONG.max)
    wanted, slot = [], dict.fromkeys(range(len(anchors.ids)), 0)
    for anchor, fallen, positive in asked:
        score = -fallen
        lower, upper = -(-window[0] * score // 100), window[1] * score // 100
        if lower > upper:  # a negative score, or no whole number in between
            continue
        slot[anchor] += 1
        uppers[anchor, slot[anchor] - 1] = upper
        lowest[anchor] = min(lowest[anchor], lower)
        wanted.append((anchor, int(anchors.ids[anchor]), positive, score, slot[anchor], lower))
    windows = spark.createDataFrame(wanted, "anchor int, anchor_id long, positive_id long, positive_score long, first int, lower long")
    best = _ranked(rows.mapInArrow(_find_negatives(share((anchors, uppers, lowest)), negatives), _FOUND), negatives)
    falling = F.sort_array(F.collect_list(F.struct("slot", F.bitwise_not("score").alias("fall"), "vec_id")))
    joined = best.groupBy("anchor").agg(falling.alias("slots")).join(F.broadcast(windows), "anchor")
    suffix = F.slice(F.filter("slots", lambda s: s["slot"] >= F.col("first")), 1, negatives)
    inside = F.filter(suffix, lambda s: F.bitwise_not(s["fall"]) >= F.col("lower"))
    found = joined.select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("at", "hit"))
    return found.select("anchor_id", "positive_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("negative_id"),
                        "positive_score", F.bitwise_not("hit.fall").alias("negative_score"))
