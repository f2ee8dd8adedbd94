"""Quality rules: a linear-chain conditional random field labels lines as content or boilerplate.

Every line with a word has features (length, kinds of characters, repetition) cut into bins. The
field gives each bin a weight for "content" and each pair of neighbouring labels a weight; Viterbi
decoding finds the best labelling of a whole document. A document is kept if enough of its words
stand in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.statistics import SYMBOL, Lines, measure, measure_lines, repeated_words
from scoreboard.llm.text import labelled_sample, mix, read_documents, steps, sums

#: Bins of each line feature.
BINS = 12
#: About so many training documents of each quality label; of a longer one, so many lines in a row.
SAMPLE_PER_LABEL = 1500
FIT_LINES = 30
#: A document is kept if at least this share of its words is in content lines.
LEAST_CONTENT = 0.5
#: Below so many words, or above this share of repeated three-word windows, a document is dropped.
LEAST_WORDS = 50
MOST_REPEATED = 0.5


class LineModel(NamedTuple):
    edges: np.ndarray
    weights: np.ndarray
    #: Weight of each pair (label of the line before, label of the line); 1 is content.
    transitions: np.ndarray

    def content_scores(self, features: np.ndarray) -> np.ndarray:
        return sum((self.weights[k][np.searchsorted(edge, features[:, k])] for k, edge in enumerate(self.edges)), np.zeros(len(features)))


def viterbi(scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Best labels of many sequences; a tie goes to content.

    ``scores`` has each line's weight for content over boilerplate. All sequences advance together,
    the longest first, so that those still running at step t are a prefix.
    """
    length = np.diff(offsets)
    order = np.argsort(-length, kind="stable")
    start, length = offsets[:-1][order], length[order]
    came_from = np.zeros((len(scores), 2), np.int8)
    best = np.zeros((len(order), 2))
    longest = int(length[0]) if len(length) else 0
    running = np.searchsorted(-length, -np.arange(longest), "left")
    for t in range(longest):
        m = running[t]
        at = start[:m] + t
        if t:
            ways = best[:m, :, None] + transitions
            came_from[at] = pick = ways[:, 1] >= ways[:, 0]
            best[:m] = np.where(pick, ways[:, 1], ways[:, 0])
        best[:m, 1] += scores[at]
    labels = np.zeros(len(scores), bool)
    now = (best[:, 1] >= best[:, 0]).astype(np.int8)
    for t in range(longest - 1, -1, -1):
        m = running[t]
        at = start[:m] + t
        labels[at] = now[:m] == 1
        now[:m] = came_from[at, now[:m]]
    return labels


def fit_field(features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, rounds: int = 150) -> LineModel:
    """Maximise the conditional likelihood of labelled sequences, with a small penalty on weights."""
    edges = np.quantile(features, np.arange(1, BINS) / BINS, axis=0).T
    bins = np.stack([np.searchsorted(edge, features[:, k]) for k, edge in enumerate(edges)], 1) + np.arange(len(edges)) * BINS
    length = np.diff(offsets)
    steps_, n = int(length.max()), len(length)
    place = np.minimum(offsets[:-1, None] + np.arange(steps_), len(features) - 1)
    there = np.arange(steps_) < length[:, None]
    y = labels[place]
    weights, transitions = np.zeros(len(edges) * BINS), np.zeros((2, 2))
    moments = [np.zeros(weights.size + 4), np.zeros(weights.size + 4)]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y[:, :-1][there[:, 1:]], y[:, 1:][there[:, 1:]]), 1)
    for k in range(1, rounds + 1):
        content = weights[bins].sum(1)[place]
        emit = np.stack([np.zeros_like(content), content], 2)
        ahead, back = np.zeros((n, steps_, 2)), np.zeros((n, steps_, 2))
        ahead[:, 0] = emit[:, 0]
        for t in range(1, steps_):
            ahead[:, t] = np.where(there[:, t, None], np.logaddexp(*np.moveaxis(ahead[:, t - 1, :, None] + transitions, 1, 0)) + emit[:, t], ahead[:, t - 1])
        for t in range(steps_ - 2, -1, -1):
            onward = transitions + (emit[:, t + 1] + back[:, t + 1])[:, None]
            back[:, t] = np.where(there[:, t + 1, None], np.logaddexp(onward[:, :, 0], onward[:, :, 1]), 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        expected = np.exp(ahead[:, :, 1] + back[:, :, 1] - total)
        error = np.zeros(len(features))
        error[place[there]] = (y - expected)[there]
        joint = ahead[:, :-1, :, None] + transitions + (emit + back)[:, 1:, None] - total[..., None, None]
        slope = np.concatenate([np.bincount(bins.ravel(), np.repeat(error, bins.shape[1]), weights.size), (pairs - np.exp(joint)[there[:, 1:]].sum(0)).ravel()])
        slope = slope / n - 1e-3 * np.concatenate([weights, transitions.ravel()])
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.1 * (moments[0] / (1 - 0.9**k)) / (np.sqrt(moments[1] / (1 - 0.99**k)) + 1e-8)
        weights, transitions = weights + move[:-4], transitions + move[-4:].reshape(2, 2)
    return LineModel(edges, weights.reshape(len(edges), BINS), transitions)


def sampled_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of each text's lines; of a long text, a run of lines that begins anywhere, by a hash."""
    for batch in steps(batches):
        lines = measure_lines(batch.column("text"))
        offsets = np.searchsorted(lines.row, np.arange(batch.num_rows + 1))
        spare = np.maximum(np.diff(offsets) - FIT_LINES, 0) + 1
        start = offsets[:-1] + mix(batch.column("doc_id").to_numpy().view(np.uint64)) % spare.astype(np.uint64)
        runs = [lines.features[int(i) : int(min(i + FIT_LINES, end))] for i, end in zip(start, offsets[1:])]
        features = pa.array([run.astype(np.float64).tobytes() for run in runs], pa.binary())
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "quality": batch.column("quality"), "features": features, "n_lines": [len(run) for run in runs]})


def train(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit on the lines of a sample of documents labelled for quality.

    Lines take their document's label. Documents are put together two by two, as pages mix content
    and boilerplate, so that the field also learns how often the label changes.
    """
    marked = labelled_sample(labels.select("doc_id", "quality"), "quality", "doc_id", SAMPLE_PER_LABEL)
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    rows = F.broadcast(marked).join(texts, "doc_id").select(F.col("doc_id").cast("long"), F.col("quality").cast("long"), "text")
    found = rows.mapInArrow(sampled_lines, "doc_id long, quality long, features binary, n_lines long").where("n_lines > 0").toArrow()
    found = found.sort_by([("doc_id", "ascending"), ("features", "ascending")])
    if not found.num_rows:
        return LineModel(np.zeros((0, BINS - 1)), np.zeros((0, BINS)), np.zeros((2, 2)))
    count = found["n_lines"].to_numpy()
    features = np.frombuffer(b"".join(found["features"].to_pylist())).reshape(count.sum(), -1)
    quality = np.repeat(found["quality"].to_numpy(), count)
    mixed = np.repeat(np.random.default_rng(0).permutation(len(count)), count)
    order = np.argsort(mixed, kind="stable")
    sequence = mixed[order] // 2
    cuts = np.flatnonzero(np.diff(sequence, prepend=-1, append=sequence[-1] + 1))
    return fit_field(features[order], quality[order], cuts)


def content_share(model: LineModel, lines: Lines, n_texts: int) -> np.ndarray:
    """Share of each text's words that are in content lines; 0 without words."""
    offsets = np.searchsorted(lines.row, np.arange(n_texts + 1))
    content = viterbi(model.content_scores(lines.features), offsets, model.transitions)
    return sums(lines.words * content, offsets) / np.maximum(sums(lines.words, offsets), 1)


def judge(docs: DataFrame, model: LineModel) -> DataFrame:
    """One row per document with its counts, ``content_share`` and the verdict ``kept``.

    A null or empty text has no words and is not kept. Repeated documents give repeated rows.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            texts = batch.column("text")
            found, lines = measure(texts), measure_lines(texts)
            n_words, repeated = np.diff(found.words.offsets), repeated_words(found.words)
            failed = (n_words < LEAST_WORDS) | (repeated > MOST_REPEATED * n_words)
            share = content_share(model, lines, len(texts))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": n_words, "word_chars": found.word_characters,
                "n_symbols": found.characters[:, SYMBOL], "n_dup_lines": np.bincount(lines.row[lines.repeats], minlength=len(texts)),
                "n_repeat_words": repeated, "base_failed": failed, "kept": ~failed & (share >= LEAST_CONTENT), "content_share": share,
            })

    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema)


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and the verdict for every document."""
    docs = read_documents(spark, base_dir)
    return judge(docs, train(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))
