"""Vectorised text helpers that run inside Arrow map functions.

A word is a run of characters other than ASCII white space (space and \\t \\n \\v \\f \\r).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that one step of a map function holds as numpy arrays.
STEP_BYTES = 4 << 20
#: Rows of a step, so that those with a wide vector for each row stay small as well.
STEP_ROWS = 10_000
#: What a Python worker keeps from one task to the next. Spark gives the same workers to later stages,
#: so tasks that do not ask to keep it let it go.
worker_cache: dict[int, object] = {}


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def remainder(key: str, divisor: int) -> Column:
    """crc32 of the key written as text, modulo ``divisor``: a split that every run repeats."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def steps(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = STEP_BYTES, most: int = STEP_ROWS, keep_cache: bool = False) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of at most ``most`` whole rows with about ``limit`` bytes of text each."""
    if not keep_cache and worker_cache:
        worker_cache.clear()
        pa.default_memory_pool().release_unused()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        step = np.cumsum(sizes, dtype=np.int64) // limit + np.arange(len(sizes)) // most
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


class Words(NamedTuple):
    """ids: a number for every word, into vocabulary; offsets: where each text's words begin."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def row_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Number the words of every text; a null text has none."""
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = parts.flatten()
    full = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    starts = parts.offsets.to_numpy().astype(np.int64)
    coded = words.filter(full).dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), before[starts - starts[0]], coded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(map(digest, strings.cast(pa.binary()).to_pylist()), np.uint64, len(strings))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offsets where each text begins."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of values within each [offset, next offset), 0 where that is empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, chosen by a hash of the key.

    Rows without a label are left out. A label with fewer rows gives them all. The choice does not
    depend on how the rows are partitioned.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) < share * (1 << 20))
