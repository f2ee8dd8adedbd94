"""SimHash near duplicates: texts whose 64-bit fingerprints differ in a few bits.

A fingerprint is cut into segments, and the number of set bits in each gives it a place in a grid.
Moving by one bit changes one number by one, so the Manhattan distance of two places never exceeds
the number of differing bits. Fingerprints within two bits therefore meet in a cell that is at most
one step from either place; those that meet are compared exactly. Where a cell is crowded, its
members are placed anew in the finest grid, whose segments are single bits: there, any two that meet
do link, and no cell has more than 65 members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.graph import components
from scoreboard.llm.text import read_documents, split_words, steps
from scoreboard.session import run_folder

#: Words of a shingle.
WORDS = 3
#: Seed of the shingles' hashes.
SEED = 42
#: Fingerprints link when at most so many bits differ. The grid's cells are made for this distance.
BITS = 2
#: A cell with more members is crowded.
CROWD = 64
#: Shingles whose bits are held at once.
SHINGLES_AT_ONCE = 1 << 17


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, and where each text's shingles begin.

    A text with fewer words than a shingle has all of them as its only one; without words it has none.
    """
    words = split_words(texts)
    count = np.diff(words.offsets)
    spaced = pc.binary_join_element_wise(words.vocabulary, "", " ").cast(pa.large_binary()).take(pa.array(words.ids))
    ends = np.frombuffer(spaced.buffers()[1], np.int64, len(spaced) + 1, spaced.offset * 8)
    data = (spaced.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    own = np.where(count >= WORDS, count - WORDS + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(own)])
    first = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], own)
    last = first + np.repeat(np.minimum(count, WORDS), own)
    digest, view = xxhash.xxh64_intdigest, memoryview(data)
    spans = zip(ends[first].tolist(), (ends[last] - 1).tolist())
    return np.fromiter((digest(view[a:b], SEED) for a, b in spans), np.uint64, len(first)), offsets


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of every text: a bit is 1 if it is set in over half of the shingles' hashes."""
    hashes, offsets = shingle_hashes(texts)
    ones = np.zeros((len(texts), 64), np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[start : start + SHINGLES_AT_ONCE]
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        row = np.searchsorted(offsets, np.arange(start, start + len(part)), "right") - 1
        begin = np.flatnonzero(np.diff(row, prepend=-1))
        ones[row[begin]] += np.add.reduceat(bits, begin, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > np.diff(offsets)[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def segment_counts(fingerprint: Column) -> Column:
    """The number of set bits in each segment of four, as the 16 hexadecimal digits of a long."""
    bits = [F.shiftrightunsigned(fingerprint, shift).bitwiseAND(F.lit(0x1111111111111111)) for shift in range(4)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def cells_around(counts: Column) -> Column:
    """The own cell of the grid and those one step away."""
    steps_away = [F.lit(0)]
    for segment in range(16):
        here, step = F.shiftright(counts, 4 * segment).bitwiseAND(F.lit(15)), F.lit(1 << 4 * segment)
        steps_away += [F.when(here < 4, step), F.when(here > 0, -step)]
    return F.transform(F.array_compact(F.array(*steps_away)), lambda step: counts + step)


def link_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) of fingerprints in the same cell, from rows in order of (cell, fingerprint).

    The members of a crowded cell come out with ``b`` null instead.
    """
    cell, node, crowded = np.zeros(0, np.int64), np.zeros(0, np.int64), None

    def compare(cell: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        start = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.zeros(0, np.int64)
        size = np.diff(np.append(start, len(cell)))
        full = np.repeat(size > CROWD, size)
        many = np.unique(node[full])
        links, cell, node, size = [], cell[~full], node[~full], size[size <= CROWD]
        for apart in range(1, int(size.max(initial=1))):
            near = np.flatnonzero((cell[apart:] == cell[:-apart]) & (np.bitwise_count((node[apart:] ^ node[:-apart]).view(np.uint64)) <= BITS))
            links.append(np.stack([node[near], node[near + apart]], 1))
        pairs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *links]), axis=0)
        return pa.RecordBatch.from_pydict({"a": np.concatenate([many, pairs[:, 0]]), "b": pa.array([None] * len(many) + pairs[:, 1].tolist(), pa.int64())})

    for batch in batches:
        cell = np.concatenate([cell, batch.column("cell").to_numpy()])
        node = np.concatenate([node, batch.column("fingerprint").to_numpy()])
        if crowded is not None:  # the rest of a cell that is already known to be crowded
            rest = int(np.searchsorted(cell, crowded, "right"))
            yield pa.RecordBatch.from_pydict({"a": node[:rest], "b": pa.nulls(rest, pa.int64())})
            cell, node = cell[rest:], node[rest:]
            crowded = crowded if not len(cell) else None
        if len(cell):
            last = int(np.searchsorted(cell, cell[-1]))
            if len(cell) - last > CROWD:
                crowded, last = cell[-1], len(cell)
            yield compare(cell[:last], node[:last])
            cell, node = cell[last:], node[last:]
    yield compare(cell, node)


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Chains of links (a, b) that connect all distinct ``fingerprint`` values within two bits."""
    spark, folder = distinct.sparkSession, run_folder(distinct.sparkSession, "fingerprint-links")
    placed = distinct.select("fingerprint", F.explode(cells_around(segment_counts(F.col("fingerprint")))).alias("cell"))
    dealt = placed.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    dealt.mapInArrow(link_in_cells, "a long, b long").write.parquet(folder)
    met = spark.read.parquet(folder)
    crowd = met.where("b is null").select("a").distinct()
    flipped = F.array(F.lit(0), *[F.lit(1 << bit if bit < 63 else -1 << 63) for bit in range(64)])
    finest = crowd.select("a", F.explode(flipped).alias("flip")).groupBy(F.col("a").bitwiseXOR(F.col("flip"))).agg(F.collect_list("a").alias("met"))
    return met.where("b is not null").union(finest.where(F.size("met") > 1).select(F.explode("met").alias("a"), F.array_min("met").alias("b")))


def group_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    component_id is the smallest doc_id that can be reached over links, the own one included. A text
    that is null or has no words has fingerprint zero, which is linked like any other. Repeated rows
    each give a row. A document without a doc_id is grouped too, but never gives its group a name.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": fingerprints(batch.column("text")).view(np.int64)})

    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "fingerprints")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, fingerprint long").write.parquet(folder)
    marked = spark.read.parquet(folder)
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = components(link_fingerprints(distinct.select("fingerprint")))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "first_id", "root")
    linked = grouped.where("root is not null")
    named = linked.join(linked.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fingerprint", "component_id")
    alone = grouped.where("root is null").select("fingerprint", F.col("first_id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named.union(alone), "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def similar_fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints."""
    return group_documents(read_documents(spark, base_dir))
