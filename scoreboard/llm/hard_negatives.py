"""Hard negatives: rows of another label that score high against an anchor, but clearly below a positive.

Each vector is stored with the mean and the deviation of its segments. In a segment, the inner product
of two vectors lies within the product of the means, times the segment's length, plus or minus the
product of the deviations; the sums over the segments bound the score. Wide segments come first. Only
pairs of anchor and row that may still matter get bounds from narrower segments, and then exact scores.
A task keeps the best rows of every anchor as it reads on, so the bounds exclude more and more.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components of a segment, from the first bounds to the last.
SEGMENTS = (16, 4)
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Components of the anchors that are broadcast and searched for together; more take several searches.
ANCHOR_VALUES = 1 << 21
#: Pairs of anchor and row whose scores a task holds at once.
PAIRS_AT_ONCE = 1 << 20
#: If a smaller share of pairs is left, they are taken one by one and no longer as a whole table.
FEW = 0.05


class Vectors(NamedTuple):
    """Ids, labels and whole-number components, with what ``summaries`` gives for each width of segment."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]

    def rows(self, at: slice) -> Vectors:
        return Vectors(self.ids[at], self.labels[at], self.values[at], [(m[at], d[at]) for m, d in self.summaries])


def summaries(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean and deviation, both times the root of its length."""
    filled = np.pad(values, ((0, 0), (0, -values.shape[1] % width))).reshape(len(values), -1, width)
    mean = filled.mean(2)
    return mean * np.sqrt(width), np.linalg.norm(filled - mean[:, :, None], axis=2)


def read_vectors(batch: pa.RecordBatch | pa.Table, length: int | None = None) -> Vectors:
    """Vectors from columns id, label and vector, with missing components as zeros up to ``length``."""
    lists = batch.column("vector")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    count = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    length = length or int(count.max(initial=1))
    row = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    values = np.zeros((len(count), max(length, 1)))
    used = place < length
    values[row[used], place[used]] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)[used])
    return Vectors(batch.column("id").to_numpy(), batch.column("label").to_numpy(), values, [summaries(values, w) for w in SEGMENTS])


class Search:
    """The best rows of every anchor within each of its windows of scores [low, high].

    ``same`` says whether rows must share the anchor's label or have another one.
    """

    def __init__(self, anchors: Vectors, low: np.ndarray, high: np.ndarray, best: int, same: bool) -> None:
        self.anchors, self.low, self.high, self.best, self.same = anchors, low.copy(), high, best, same
        self.found = np.zeros((4, 0), np.int64)  # anchor, window, score, id
        self.new: list[np.ndarray] = []

    def _possible(self, at: slice, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of anchor and row that may have a score in some window."""
        own = self.anchors.rows(at)
        least, most = self.low[at].min(1), self.high[at].max(1)
        allowed = (own.labels[:, None] == rows.labels) == self.same
        allowed &= own.ids[:, None] != rows.ids
        left = None
        for (mean, deviation), (row_mean, row_deviation) in zip(own.summaries, rows.summaries):
            if left is None:
                middle, spread = mean @ row_mean.T, deviation @ row_deviation.T
                spread = spread * (1 + 1e-9) + 1e-3  # rounding must not exclude a pair
                allowed &= (middle + spread >= least[:, None]) & (middle - spread <= most[:, None])
                if allowed.mean() < FEW:
                    left = np.nonzero(allowed)
            else:
                a, r = left
                middle, spread = (mean[a] * row_mean[r]).sum(1), (deviation[a] * row_deviation[r]).sum(1) * (1 + 1e-9) + 1e-3
                may = (middle + spread >= least[a]) & (middle - spread <= most[a])
                left = a[may], r[may]
        return left or np.nonzero(allowed)

    def add(self, rows: Vectors) -> None:
        step = max(1, PAIRS_AT_ONCE // max(1, len(rows.ids)))
        for start in range(0, len(self.anchors.ids), step):
            at = slice(start, start + step)
            a, r = self._possible(at, rows)
            values = self.anchors.values[at]
            if len(a) < FEW * len(values) * len(rows.ids):
                score = np.einsum("ij,ij->i", values[a], rows.values[r])
            else:
                score = (values @ rows.values.T)[a, r]
            a += start
            for window in range(self.low.shape[1]):
                hit = np.flatnonzero((score >= self.low[a, window]) & (score <= self.high[a, window]))
                self.new.append(np.stack([a[hit], np.full(len(hit), window), score[hit].astype(np.int64), rows.ids[r[hit]]]))
            if sum(part.shape[1] for part in self.new) > PAIRS_AT_ONCE // 4:
                self.prune()

    def prune(self) -> None:
        """Keep the best rows of each window and raise the score that others must reach."""
        self.found, self.new = np.concatenate([self.found, *self.new], 1), []
        anchor, window, score, ids = self.found
        group = anchor * self.low.shape[1] + window
        order = np.lexsort((ids, -score, group))
        group = group[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        self.found = self.found[:, order[place < self.best]]
        last = order[place == self.best - 1]
        self.low[anchor[last], window[last]] = np.maximum(self.low[anchor[last], window[last]], score[last])


def search(rows: DataFrame, anchors: Vectors, low: np.ndarray, high: np.ndarray, best: int, same: bool) -> DataFrame:
    """Columns anchor (its number), window, score and id: the ``best`` rows of all, with their place as rank."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, low, high = sent.value
        task = Search(own, low, high, best, same)
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                task.add(read_vectors(batch.slice(start, 2048), own.values.shape[1]))
        task.prune()
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in task.found], ["anchor", "window", "score", "id"])

    found = rows.mapInArrow(scan, "anchor long, window long, score long, id long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and positive, the first negatives by score, ties by smaller id.

    ``vectors`` has columns vec_id, label and embedding. An anchor's positives are its highest-scoring
    rows of the same label. A negative has another label and a score between ``least`` and ``most``
    per cent of the positive's. Columns: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.

    Rows without an id, a label or a vector, or with a missing or non-finite component, take no part.
    Vectors may differ in length; what an anchor lacks counts as zero. Of rows that share an anchor's id, the
    smallest is the anchor and none is its partner; otherwise repeated rows count each. Scores are exact
    below 2^53.
    """
    spark = vectors.sparkSession
    whole = F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    chosen = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rounds = -(-(chosen.agg(F.sum(F.greatest(F.size("vector"), F.lit(64)))).first()[0] or 0) // ANCHOR_VALUES)
    rows = rows.drop("is_anchor")
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in range(rounds):
        anchors = read_vectors(chosen.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == part).toArrow())
        n = len(anchors.ids)
        if not n:
            continue
        any_score = np.full((n, 1), np.inf)
        near = search(rows, anchors, -any_score, any_score, positives, True).toArrow()  # a few for each of these anchors
        who, place = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        score = near["score"].to_numpy()
        low, high = np.full((n, positives), np.inf), np.full((n, positives), -np.inf)
        low[who, place], high[who, place] = -(-least * score // 100), most * score // 100
        names = pa.table({"anchor": who, "window": place, "anchor_id": anchors.ids[who], "positive_id": near["id"], "positive_score": score})
        found = search(rows, anchors, low, high, negatives, False).join(spark.createDataFrame(names), ["anchor", "window"])
        result = result.union(found.select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result
