"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

Each id is replaced by its rank in order of frequency and written in as few bytes as the rank needs.
The lengths go to separate control bytes, two bits for each value, so that a reader finds all
values of a block with one table look-up for every control byte. A file is a Parquet file whose
rows are blocks of whole documents in ascending doc_id order; a second table lists the ids by rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.text import read_documents, steps
from scoreboard.llm.tokens import part_starts, tokenizer_path, unpack_ids, write_token_table
from scoreboard.session import run_folder

#: The id that ends each document.
END = 0
#: For each control byte, the bytes of its four values.
LENGTHS = np.stack([(np.arange(256) >> shift & 3) + 1 for shift in (0, 2, 4, 6)], 1)


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    more = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[: len(values)] = more
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    return control.tobytes(), data.tobytes()


def decode_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    begin = np.cumsum(length) - length
    padded = np.frombuffer(data + bytes(3), np.uint8)
    values = np.zeros(count, np.uint32)
    for k in range(4):
        part = padded[begin + k].astype(np.uint32) << np.uint32(8 * k)
        values |= np.where(length > k, part, np.uint32(0))
    return values


def id_counts(table: DataFrame) -> DataFrame:
    """How often each id occurs in a token table."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in steps(batches, "ids"):
            more = np.bincount(unpack_ids(batch), minlength=len(total))
            more[: len(total)] += total
            total = more
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": found, "n": total[found]})

    return table.select("n_tokens", "ids").mapInArrow(rows, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(table: DataFrame, folder: str) -> None:
    """Write a token table as files of blocks under ``folder``, in ascending doc_id order."""
    spark = table.sparkSession
    ranked = [r["id"] for r in id_counts(table).orderBy(F.desc("n"), "id").collect()]  # as many as the vocabulary at most
    spark.createDataFrame(list(enumerate(ranked)), "rank long, id long").coalesce(1).write.parquet(f"{folder}/ids_by_rank")
    rank = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank[ranked] = np.arange(len(ranked))
    ranks = spark.sparkContext.broadcast(rank)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in steps(batches, "ids"):
            ids = unpack_ids(batch)
            control, data = encode_values(ranks.value[ids])
            yield pa.RecordBatch.from_pydict({
                "part": [part], "start": [start], "n_tokens": [len(ids)], "doc_ids": [batch.column("doc_id").to_pylist()],
                "lengths": [batch.column("n_tokens").to_pylist()], "control": [control], "data": [data],
            })
            start += len(ids)

    schema = "part long, start long, n_tokens long, doc_ids array<long>, lengths array<long>, control binary, data binary"
    ordered = table.select("doc_id", "n_tokens", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, schema).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Documents from token files: doc_id, start (the ids of all documents before it), n_tokens, ids_crc32.

    A last column holds the ids, if they are asked for.
    """
    listed = spark.read.parquet(f"{folder}/ids_by_rank").orderBy("rank").collect()
    by_rank = spark.sparkContext.broadcast(np.array([r["id"] for r in listed], "<u4"))
    table = spark.read.parquet(f"{folder}/blocks")
    starts = spark.sparkContext.broadcast(part_starts(table))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids = by_rank.value[decode_values(block["control"], block["data"], block["n_tokens"])]
                lengths = np.array(block["lengths"], np.int64)
                ends = np.cumsum(lengths)
                view = memoryview(ids.tobytes())
                cut = [view[a:b] for a, b in zip((4 * (ends - lengths)).tolist(), (4 * ends).tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(block["doc_ids"], pa.int64()), "start": starts.value[block["part"]] + block["start"] + ends - lengths,
                    "n_tokens": lengths, "ids_crc32": pa.array(map(zlib.crc32, cut), pa.int64()),
                    **({"ids": pa.array(map(bytes, cut), pa.binary())} if with_ids else {}),
                })

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return table.mapInArrow(rows, schema + ", ids binary" if with_ids else schema)


def document_token_files(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of every document to files and return what the files hold.

    A null text is an empty document, whose only id is the end. Documents with the same doc_id
    follow each other in the order of their ids.
    """
    folder = run_folder(spark, "token-files")
    table = write_token_table(read_documents(spark, base_dir), tokenizer_path("byte_bpe_50k.json", tokenizer_dir), END, f"{folder}/encoded")
    write_token_files(table, folder)
    return read_token_files(spark, folder, with_ids=False)
