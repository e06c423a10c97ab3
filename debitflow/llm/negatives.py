"""Hard negatives for contrastive training: unlike-labelled vectors that score close to a positive.

Scores of all vectors against the anchors are computed in blocks, as matrix
products. Only what can matter leaves a task: an anchor's best positives
first, then, once these are known, the best negatives in the score window of each
positive. What remains is packed into keys of (anchor, descending score, id) and
brought in order by one secondary sort. A task then reads each anchor as a stream:
a positive opens its window, and each negative is emitted for the windows that
hold it. No anchor is ever held as a whole.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debitflow.config import shared_root

POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 30, 90
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Components of the anchors that are sent to all tasks at a time (32,768 anchors of 64).
ANCHOR_VALUES = 1 << 21
#: Rows and anchors multiplied at a time.
ROW_BLOCK, ANCHOR_BLOCK = 8_192, 1_024
#: A component beyond this has no score that fits in 64 bits.
LARGEST = 2.0**28

SCORED = "anchor_id long, score long, id long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
#: Anchor, inverted score, whether it is a negative, id: big-endian, so bytes sort like the values.
KEY = ">QQBQ"
SIGN = 1 << 63


def _usable(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids, labels and scaled vectors of the rows that can be scored."""
    ids, labels, vectors = [], [], []
    for row_id, label, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
        if row_id is None or label is None or not vector.is_valid:
            continue
        scaled = np.floor(vector.values.to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
        if (np.abs(scaled) <= LARGEST).all():  # false for NaN, which stands for NULL too
            ids.append(row_id)
            labels.append(label)
            vectors.append(scaled)
    return np.array(ids, np.int64), np.array(labels, np.int64), vectors


def _matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as rows; missing components count as 0, surplus ones are never multiplied."""
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors, strict=True):
        row[: min(width, len(vector))] = vector[:width]
    return matrix


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact whole-number inner products, in the narrowest type that holds them."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)))
    largest = np.abs(a).max() * np.abs(b).max() * a.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


class _Best:
    """The k best scores of each slot; of equal scores those that came first."""

    def __init__(self, slots: int, k: int) -> None:
        self.k = k
        self.needed = np.full(slots, np.iinfo(np.int64).min)  # a score must exceed this to enter a slot
        self.slot = self.score = self.row = self.id = np.empty(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, row: np.ndarray, ids: np.ndarray) -> None:
        slot, score = np.concatenate((self.slot, slot)), np.concatenate((self.score, score.astype(np.int64)))
        row, ids = np.concatenate((self.row, row)), np.concatenate((self.id, ids))
        order = np.lexsort((row, -score, slot))
        slot, score, row, ids = slot[order], score[order], row[order], ids[order]
        starts = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1]))) if len(slot) else slot
        rank = np.arange(len(slot)) - np.repeat(starts, np.diff(np.append(starts, len(slot))))
        kept, last = rank < self.k, rank == self.k - 1
        self.needed[slot[last]] = score[last]
        self.slot, self.score, self.row, self.id = slot[kept], score[kept], row[kept], ids[kept]


def _windows(anchor_ids: np.ndarray, positives: DataFrame | None) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score wanted, one column per window: everything, or what suits each positive."""
    if positives is None:
        return np.full((len(anchor_ids), 1), -(2**62)), np.full((len(anchor_ids), 1), 2**62)
    low = np.ones((len(anchor_ids), POSITIVES), np.int64)  # low above high: an empty window
    high = np.zeros_like(low)
    places = {anchor: at for at, anchor in enumerate(anchor_ids.tolist())}
    for anchor, score, place in positives.select("anchor_id", "score", "place").collect():
        low[places[anchor], place - 1], high[places[anchor], place - 1] = -(-LOWEST * score // 100), HIGHEST * score // 100
    return low, high


def _partners(batches: Iterator[pa.RecordBatch], anchors: tuple[np.ndarray, ...], same_label: bool) -> Iterator[pa.RecordBatch]:
    """The anchors' best partners among the rows of one task, which come in ascending order of id."""
    anchor_ids, anchor_labels, matrix, low, high = anchors
    slots = low.shape[1]
    best, row = _Best(low.size, POSITIVES if same_label else NEGATIVES), 0

    def score(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        for start in range(0, len(anchor_ids), ANCHOR_BLOCK):
            block = slice(start, start + ANCHOR_BLOCK)
            scores = _products(matrix[block], vectors)
            wanted = (anchor_labels[block, None] == labels) == same_label
            if same_label:
                wanted &= anchor_ids[block, None] != ids
            for slot in range(slots):
                bar = np.maximum(low[block, slot], np.maximum(best.needed[slot::slots][block], -(2**62)) + 1)
                inside = (scores >= bar[:, None].astype(scores.dtype)) & (scores <= high[block, slot, None].astype(scores.dtype))
                anchor, column = np.nonzero(inside & wanted)
                if len(anchor):
                    best.add((anchor + start) * slots + slot, scores[anchor, column], row + column, ids[column])

    for batch in batches:
        start = 0
        while start < batch.num_rows:
            step = min(ROW_BLOCK, max(256, row))  # a small block first: it sets the bar for all others
            ids, labels, vectors = _usable(batch.slice(start, step))
            score(ids, labels, _matrix(vectors, matrix.shape[1]))
            start, row = start + step, row + step
    # A partner in several windows of an anchor is passed on once.
    _, once = np.unique(np.stack((best.slot // slots, best.row)), axis=1, return_index=True)
    columns = (anchor_ids[best.slot[once] // slots], best.score[once], best.id[once])
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["anchor_id", "score", "id"])


def _search(rows: DataFrame, anchors: DataFrame, batches: int, positives: DataFrame | None) -> DataFrame:
    """The partners that each task finds, for one bounded batch of anchors after the other."""
    found, same_label = [], positives is None
    for number in range(batches):
        table = anchors.where(F.col("batch") == number).select("id", "label", "vector").toArrow().combine_chunks()
        ids, labels, vectors = _usable(table.to_batches()[0]) if table.num_rows else _usable(pa.RecordBatch.from_pylist([], table.schema))
        matrix = _matrix(vectors, max(map(len, vectors), default=0))
        windows = _windows(ids, None if same_label else positives.where(F.col("batch") == number))
        sent = rows.sparkSession.sparkContext.broadcast((ids, labels, matrix, *windows))

        def search(parts: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            return _partners(parts, sent.value, same_label)

        found.append(rows.mapInArrow(search, SCORED).withColumn("batch", F.lit(number)))
    return reduce(DataFrame.union, found)


def _key(anchor: int, score: int, negative: bool, row_id: int) -> bytes:
    return struct.pack(KEY, anchor + SIGN, SIGN - 1 - score, negative, row_id + SIGN)


def _open_windows(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Read pairs in order; every positive opens a window, negatives are emitted for the windows they are in."""
    current, windows = None, []
    for key, _ in keys:
        anchor, score, negative, row_id = struct.unpack(KEY, key)
        score, row_id = SIGN - 1 - score, row_id - SIGN
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([row_id, score, 0])
            continue
        for window in windows:
            positive, its_score, emitted = window
            if emitted < NEGATIVES and LOWEST * its_score <= 100 * score <= HIGHEST * its_score:
                window[2] += 1
                yield anchor - SIGN, positive, window[2], row_id, its_score, score


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor and positive, the best negatives that score 30% to 90% of the positive.

    `vectors` has vec_id, label and embedding; rows for which `is_anchor` holds are
    the anchors. A score is the inner product of the components times 256, rounded
    down. An anchor's positives are its 5 best other rows of the same label; each gets
    up to 10 rows of other labels, best first. Equal scores go by smaller vec_id.

    Rows with a NULL id, label or vector, or with a component that is NULL, not finite or
    over 2**20 in size, take no part. Missing components of shorter vectors count
    as 0. Of rows that repeat an anchor's id only one is an anchor.
    """
    spark = vectors.sparkSession
    shared_root(spark)  # checkpoints go to the shared folder
    picked = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"), is_anchor.alias("is_anchor")
    ).where("id is not null and label is not null and vector is not null")
    anchors = picked.where("is_anchor").dropDuplicates(["id"]).drop("is_anchor").checkpoint()
    count, longest = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    batches = max(1, -(-count * max(longest or 0, 64) // ANCHOR_VALUES))
    anchors = anchors.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)))
    rows = picked.select("id", "label", "vector").sortWithinPartitions("id")

    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    positives = (
        _search(rows, anchors, batches, None).withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= POSITIVES).checkpoint()
    )
    negatives = _search(rows, anchors, batches, positives)
    pairs = positives.select("anchor_id", "score", F.lit(False), "id").union(negatives.select("anchor_id", "score", F.lit(True), "id"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = pairs.rdd.map(lambda pair: (_key(*pair), None)).repartitionAndSortWithinPartitions(tasks, lambda key: crc32(key[:8]))
    return spark.createDataFrame(ordered.mapPartitions(_open_windows), RESULT)
