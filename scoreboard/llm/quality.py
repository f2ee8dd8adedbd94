"""Quality classifier: gradient-boosted trees on histograms of document statistics.

Trees are grown on binned features and stored as one array for each level, so that scoring a batch
is a few numpy look-ups per level over all documents and trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.statistics import measure, measure_lines, repeated_words
from scoreboard.llm.text import labelled_sample, read_documents, remainder, steps

BINS = 64
TREES = 60
DEPTH = 4
LEARNING_RATE = 0.2
#: Least sum of second derivatives in a leaf, and the penalty on leaf values.
LEAST_WEIGHT = 2.0
PENALTY = 1.0
#: About so many training documents of each label.
SAMPLE_PER_LABEL = 4000
#: Scores from here on are predicted as label 1.
GOOD = 0.7


class Trees(NamedTuple):
    """Complete trees: node i has the children 2i + 1 and 2i + 2; a row goes right if its bin is over ``cut``."""

    edges: np.ndarray
    start: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins = _binned(features, self.edges)
        node = np.zeros((len(bins), len(self.leaf)), np.int64)
        tree, row = np.arange(len(self.leaf)), np.arange(len(bins))[:, None]
        for _ in range(DEPTH):
            node = 2 * node + 1 + (bins[row, self.feature[tree, node]] > self.cut[tree, node])
        return 1 / (1 + np.exp(-self.start - self.leaf[tree, node - (2**DEPTH - 1)].sum(1)))


def _binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(edge, features[:, k]) for k, edge in enumerate(edges)], 1)


def grow(features: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees on the logistic loss, level by level from histograms of first and second derivatives."""
    edges = np.quantile(features, np.arange(1, BINS) / BINS, axis=0).T
    bins = _binned(features, edges)
    n, width = bins.shape
    rate = np.clip(labels.mean(), 0.01, 0.99)
    start = float(np.log(rate / (1 - rate)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    feature, cut = np.zeros((TREES, inner), np.int64), np.full((TREES, inner), BINS)
    leaf, margin = np.zeros((TREES, leaves)), np.full(n, start)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        first, second = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(DEPTH):
            base, here = 2**level - 1, 2**level
            cell = (((node - base)[:, None] * width + np.arange(width)) * BINS + bins).ravel()
            g, h = (np.bincount(cell, np.repeat(x, width), here * width * BINS).reshape(here, width, BINS).cumsum(2) for x in (first, second))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g**2 / (h + PENALTY) + (all_g - g) ** 2 / (all_h - h + PENALTY) - all_g**2 / (all_h + PENALTY)
            gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
            best = gain.reshape(here, -1).argmax(1)
            splits = gain.reshape(here, -1)[np.arange(here), best] > 1e-9
            feature[tree, base : base + here] = best // BINS
            cut[tree, base : base + here] = np.where(splits, best % BINS, BINS)
            node = 2 * node + 1 + (bins[np.arange(n), feature[tree, node]] > cut[tree, node])
        at = node - inner
        leaf[tree] = LEARNING_RATE * np.bincount(at, first, leaves) / (np.bincount(at, second, leaves) + PENALTY)
        margin += leaf[tree, at]
    return Trees(edges, start, feature, cut, leaf)


def document_features(texts: pa.Array) -> np.ndarray:
    """Statistics of whole texts: words, characters, repetition and lines."""
    found, lines, n = measure(texts), measure_lines(texts), len(texts)
    words = np.maximum(np.diff(found.words.offsets), 1)
    count = np.maximum(np.bincount(lines.row, minlength=n), 1)
    again = np.bincount(lines.row[lines.repeats], minlength=n)
    return np.column_stack([found.features, repeated_words(found.words) / words, words / count, again / count])


def train(docs: DataFrame, labels: DataFrame) -> Trees:
    """Fit on a sample of the labelled documents, the held-out quarter left out."""
    known = labels.select("doc_id", "quality").where(remainder("doc_id", 4) != 2)
    marked = labelled_sample(known, "quality", "doc_id", SAMPLE_PER_LABEL)
    texts = F.broadcast(marked).join(docs.select("doc_id", "text"), "doc_id").select("doc_id", F.col("quality").cast("double"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            features = [row.tobytes() for row in document_features(batch.column("text")).astype(np.float64)]
            yield pa.RecordBatch.from_pydict({"quality": batch.column("quality"), "features": pa.array(features, pa.binary())})

    rows = texts.mapInArrow(describe, "quality double, features binary").toArrow().sort_by([("features", "ascending"), ("quality", "ascending")])
    if not rows.num_rows:
        return grow(np.zeros((1, len(document_features(pa.array([""]))[0]))), np.array([0.5]))
    return grow(np.frombuffer(b"".join(rows["features"].to_pylist())).reshape(rows.num_rows, -1), rows["quality"].to_numpy())


def classify(docs: DataFrame, model: Trees) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from a score of 0.7 on).

    A null text is scored as an empty one. Repeated documents give repeated rows.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            score = model.score(document_features(batch.column("text")))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": score, "predicted": (score >= GOOD).astype(np.int32)})

    held_out = F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out")
    return docs.select(F.col("doc_id").cast("long"), held_out, "text").mapInArrow(rows, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    docs = read_documents(spark, base_dir)
    return classify(docs, train(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
