"""Language identification by the nearest centroid.

A text becomes a normalised TF-IDF vector of its hashed byte trigrams. Every language has several
centroids, found by clustering its training texts, since table-like, shouted and ordinary texts
of one language lie apart. A text takes the language of the centroid with the highest cosine; if
even that one is far away, the text is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.text import labelled_sample, read_documents, remainder, steps, utf8_bytes

#: Hash buckets of a vector.
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
#: Texts whose vectors a task holds at once.
VECTOR_ROWS = 500
#: Bytes with all that is not a letter turned into a space; bytes over 127 belong to letters.
LETTERS = np.where([b > 127 or chr(b).isalpha() for b in range(256)], np.arange(256), 32).astype(np.uint8)
#: Centroids of each language.
CLUSTERS = 4
#: About so many training texts of each language are used to fit the centroids.
SAMPLE_PER_LANGUAGE = 600
#: A text is rejected if its cosine is under this share of what nearly all training texts reach.
REJECT_SHARE = 0.5
#: A text of so many trigrams must reach half of what a very long one must.
HALF_TRIGRAMS = 50
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    centroids: np.ndarray
    #: Number of the language of each centroid.
    owner: np.ndarray
    idf: np.ndarray
    least_cosine: float


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of the hashed trigrams of each text, in lower case.

    Whatever is not a letter counts as a space, and trigrams with two spaces next to each other are
    left out, so that symbols do not outweigh the words.
    """
    data, offsets = utf8_bytes(pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(texts, "")), "", " "))
    n, data = len(texts), LETTERS[data]
    if not n:
        return np.zeros((n, BUCKETS), np.float32)
    space = data == 32
    wide = data.astype(np.uint32)
    code = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA6B) + wide[2:] * np.uint32(0xC2B2AE35)
    bucket = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS)
    row = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    counted = (row[:-2] == row[2:]) & ~(space[1:-1] & (space[:-2] | space[2:]))
    cell = row[:-2] * BUCKETS + bucket
    return np.bincount(cell[counted], minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-12))


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means; each start is the vector farthest from the earlier ones."""
    centres = unit_rows(vectors.mean(0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        centres = unit_rows(np.vstack([vectors[nearest == i].sum(0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def expected(counts: np.ndarray) -> np.ndarray:
    """How near texts come to a centroid, as far as that depends on their length."""
    total = counts.sum(1)
    return total / (total + HALF_TRIGRAMS)


def fit(counts: np.ndarray, languages: list[str], idf: np.ndarray) -> LanguageModel:
    """Fit centroids on trigram counts of texts in known languages."""
    names = sorted(set(languages))
    vectors = unit_rows(counts * idf)
    label = np.array([names.index(x) for x in languages])
    groups = [_cluster(vectors[label == i], CLUSTERS) for i in range(len(names))]
    reached = np.concatenate([(vectors[label == i] @ c.T).max(1) / np.maximum(expected(counts[label == i]), 1e-6) for i, c in enumerate(groups)]) if names else np.zeros(1)
    owner = np.repeat(np.arange(len(names)), [len(c) for c in groups])
    return LanguageModel(names, np.vstack([*groups, np.zeros((0, BUCKETS))]).astype(np.float32), owner, idf, REJECT_SHARE * float(np.quantile(reached, 0.005)))


def predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine and whether it is rejected, of each text."""
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    counts = trigram_counts(texts)
    cosine = unit_rows(counts * model.idf) @ model.centroids.T
    best = cosine.argmax(1)
    score = np.where(lettered, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
    names = [model.languages[i] if known else UNKNOWN for i, known in zip(model.owner[best].tolist(), lettered.tolist())]
    return names, score, ~lettered | (score < model.least_cosine * expected(counts))


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """The weight of each bucket, from the number of texts that have it among all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in steps(batches, most=VECTOR_ROWS):
            total[:-1] += (trigram_counts(batch.column("text")) > 0).sum(0)
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS + 1), "n": total})

    total = np.zeros(BUCKETS + 1)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return np.log((1 + total[-1]) / (1 + total[:-1])).astype(np.float32) + 1


def train(docs: DataFrame) -> LanguageModel:
    """Fit on the documents with text and language, the held-out quarter left out.

    The weights of the trigrams come from all of them, the centroids from a sample.
    """
    known = docs.select("doc_id", "text", "lang").where((remainder("doc_id", 4) != 2) & F.col("text").isNotNull() & F.col("lang").isNotNull())

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, most=VECTOR_ROWS):
            counts = [row.tobytes() for row in trigram_counts(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "counts": pa.array(counts, pa.binary())})

    sample = labelled_sample(known, "lang", "doc_id", SAMPLE_PER_LANGUAGE).select("text", "lang")
    rows = sample.mapInArrow(vectors, "lang string, counts binary").toArrow().sort_by([("lang", "ascending"), ("counts", "ascending")])
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return fit(counts, rows["lang"].to_pylist(), inverse_frequencies(known))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score and rejected.

    A text that is null or has no letter is ``und``, scores 0 and is rejected. The fewer trigrams a
    text has, the less near it must come to a centroid not to be rejected. Equal cosines go to
    the language that is first in the alphabet.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, most=VECTOR_ROWS):
            names, score, rejected = predict(model, batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "lang_pred": pa.array(names, pa.string()), "score": score, "rejected": rejected})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "text")
    return rows.mapInArrow(label, "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language is recognised, columns unchanged.

    Null texts and texts without a letter go. Each of several equal rows stays or goes like the others.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, most=VECTOR_ROWS):
            yield batch.filter(pa.array(~predict(model, batch.column("text"))[2]))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    docs = read_documents(spark, base_dir)
    return identify(docs, train(docs))
