"""Hard negatives by a vertical scan: vectors are read dimension by dimension.

A block keeps its vectors by column.  Each anchor reads the columns in the order
of its own largest components, so that its partial scores settle early.  What
the unread columns can still add lies between the sums of their least and
greatest contributions.  After every few columns, rows that can no longer be
among the best of any asked score range leave the candidate set; for those that
remain to the end the scores are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.vectors import usable
from paddock.session import materialize

BLOCK_ROWS = 8192
ANCHORS_AT_ONCE = 16384
# Shares of the columns after which candidates are ruled out.
PAUSES = (0.5, 0.7, 0.8, 0.9, 1.0)


class Columns:
    """One block of whole-number vectors, by column."""

    def __init__(self, vectors: np.ndarray):
        self.data = np.ascontiguousarray(vectors.T)
        self.least, self.most = self.data.min(axis=1), self.data.max(axis=1)

    def best(self, anchor: np.ndarray, candidates: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that hold the k highest scores of every range [low, high], and their exact scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.most], axis=0)[:, order]
        known, read = np.zeros(len(candidates)), 0
        for share in PAUSES:
            stop = int(np.ceil(len(order) * share))
            columns, read = order[read:stop], stop
            block = self.data[columns]
            known = known + anchor[columns] @ (block if len(candidates) == block.shape[1] else block[:, candidates])
            fewest, utmost = known + ends[0, stop:].sum(), known + ends[1, stop:].sum()
            alive = np.zeros(len(candidates), dtype=bool)
            for low, high in zip(lows, highs, strict=True):
                sure = fewest[(fewest >= low) & (utmost <= high)]
                floor = np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) >= k else low
                alive |= (utmost >= floor) & (fewest <= high)
            candidates, known = candidates[alive], known[alive]
        return candidates, known


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(table.num_rows, -1)


def _scan(rows: pa.Table, anchors: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The k best rows of one block for each score range of each anchor."""
    found: list[tuple[np.ndarray, ...]] = []
    if rows.num_rows and anchors.num_rows:
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        block = Columns(_matrix(rows))
        asked = zip(anchors.column("vec_id").to_pylist(), anchors.column("label").to_pylist(), _matrix(anchors),
                    anchors.column("lows").to_pylist(), anchors.column("highs").to_pylist(), strict=True)
        for anchor_id, label, vector, lows, highs in asked:
            candidates = np.flatnonzero(((labels == label) == same_label) & (ids != anchor_id))
            at, score = block.best(vector, candidates, lows, highs, k)
            for n, (low, high) in enumerate(zip(lows, highs, strict=True)):
                inside = np.flatnonzero((score >= low) & (score <= high))
                top = inside[np.lexsort((ids[at[inside]], -score[inside]))[:k]]
                found.append((np.full(len(top), anchor_id), np.full(len(top), n), ids[at[top]], score[top].astype(np.int64)))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, dtype=np.int64)] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "range", "vec_id", "score"])


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, turns: int, same_label: bool, k: int) -> DataFrame:
    """The k best rows of each anchor and score range over all blocks, ``place`` counting from 1."""
    place = ["dim", "block", "turn"]
    home = rows.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    asked = anchors.select(
        *[F.col(c).alias(c) for c in anchors.columns], F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(turns)).cast("int").alias("turn"))
    found = home.groupBy(*place).cogroup(asked.groupBy(*place)).applyInArrow(
        lambda left, right: _scan(left, right, same_label, k), "anchor_id long, range long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, every: int, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Rows of another label that score nearly as high as an anchor's own positives.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``.  Scores are
    inner products of ``floor(scale * x)``.  An anchor's positives are its
    ``positives`` best rows of the same label.  For each of them the best
    ``negatives`` rows of other labels are returned whose score is ``low`` to
    ``high`` per cent of the positive's.  Ties go to the smaller ``vec_id``.

    Rows take no part if their id or label is null, or if the vector is null,
    empty or holds a null or non-finite component.  Copies of a row count once,
    rows under the anchor's own id are not its candidates, and vectors are
    compared with those of equal length only.  Other columns are ignored, and an
    empty table gives no rows.
    """
    rows = usable(vectors.where("label IS NOT NULL"), also=("label",)).select(
        F.size("v").alias("dim"), "vec_id", F.col("label").cast("long").alias("label"),
        F.transform("v", lambda x: F.floor(x * scale).cast("double")).alias("v")).distinct()
    total = rows.count()
    blocks, turns = max(1, -(-total // BLOCK_ROWS)), max(1, -(-total // (every * ANCHORS_AT_ONCE)))
    anchors = rows.where(F.col("vec_id") % every == 0)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    anywhere = anchors.withColumn("lows", F.array(F.lit(float("-inf")))).withColumn("highs", F.array(F.lit(float("inf"))))
    near = materialize(_search(rows, anywhere, blocks, turns, True, positives))
    # Scores are whole numbers, so the ends of a range are too.
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct(
        "place", F.ceil(F.col("score") * low / 100).cast("double").alias("low"), F.floor(F.col("score") * high / 100).cast("double").alias("high")))).alias("own"))
    ranged = anchors.join(ranges, "vec_id").select(*anchors.columns, F.col("own.low").alias("lows"), F.col("own.high").alias("highs"))
    hard = _search(rows, ranged, blocks, turns, False, negatives)
    kept = near.select("anchor_id", (F.col("place") - 1).cast("long").alias("range"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(kept, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
