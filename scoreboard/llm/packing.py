"""Packing: all documents' ids form one stream, which is cut into sequences of equal length.

The first pass encodes the documents and gives each its offset within its partition; the sums of
the partitions' totals turn these into offsets in the whole stream. A document that crosses the end
of a sequence is cut there, with a record for each piece. Only the last sequence can be short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreboard.llm.text import read_documents, steps
from scoreboard.llm.tokens import part_starts, tokenizer_path, unpack_ids, write_token_table
from scoreboard.session import run_folder

SEQUENCE = 4096
#: The id that ends each document.
END = 2


def cut_sequences(table: DataFrame, length: int = SEQUENCE, with_ids: bool = True) -> DataFrame:
    """The pieces of every document in a token table.

    A row says that ``length`` ids of the document, from ``start`` on, lie in sequence
    ``sequence_id`` at ``offset``; ``ids_crc32`` is their checksum and ``ids``, if asked for, holds them.
    """
    starts = table.sparkSession.sparkContext.broadcast(part_starts(table))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "ids"):
            count = batch.column("n_tokens").to_numpy()
            base = np.array([starts.value[p] for p in batch.column("part").to_pylist()])
            begin = base + batch.column("start").to_numpy()
            first, last = begin // length, (begin + count - 1) // length
            pieces = last - first + 1
            row = np.repeat(np.arange(len(count)), pieces)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces - first, pieces)
            start = np.maximum(sequence * length, begin[row])
            end = np.minimum((sequence + 1) * length, (begin + count)[row])
            ids, ahead = unpack_ids(batch), (np.cumsum(count) - count - begin)[row]
            view = memoryview(ids.tobytes())
            cut = [view[a:b] for a, b in zip((4 * (start + ahead)).tolist(), (4 * (end + ahead)).tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row)), "start": start - begin[row], "length": end - start,
                "ids_crc32": pa.array(map(zlib.crc32, cut), pa.int64()), "doc_tokens": count[row], "sequence_id": sequence,
                "offset": start - sequence * length, **({"ids": pa.array(map(bytes, cut), pa.binary())} if with_ids else {}),
            })

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return table.mapInArrow(rows, schema + ", ids binary" if with_ids else schema)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True) -> DataFrame:
    """Encode and pack documents; a null text is an empty document, whose only id is the end.

    Every row is a document of its own, also one that repeats another or has no doc_id.
    """
    folder = run_folder(docs.sparkSession, "packing")
    return cut_sequences(write_token_table(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir), END, folder), with_ids=with_ids)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack(read_documents(spark, base_dir), with_ids=False)
