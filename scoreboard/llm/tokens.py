"""Token ids of documents, from a tokenizer file of the ``tokenizers`` library.

Byte-pair tokenizers never merge across the start of white space, or from a letter into a mark such
as a comma. A text is cut there and each distinct piece is encoded once; a worker keeps what it has
encoded for later batches.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.llm.text import steps, sums, utf8_bytes, worker_cache

#: A worker forgets its pieces when they take about so many bytes, which bounds its memory.
KEPT_BYTES = 64 << 20
#: Bytes that a kept piece takes besides its text.
PIECE_BYTES = 200
#: White space outside ASCII: no cut is made behind it, as it belongs to the white space that follows.
WIDE_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


OTHER, SPACE, LETTER, MARK = range(4)
#: Kinds of ASCII characters; bytes of other characters, digits and controls are OTHER.
BYTE_KIND = np.array([SPACE if b == 32 or 9 <= b <= 13 else OTHER if not 33 <= b <= 126 else LETTER if chr(b).isalpha() else OTHER if chr(b).isdigit() else MARK for b in range(256)], np.uint8)
#: Small ASCII letters for capitals, a space for ASCII white space.
FOLDED = np.array([32 if BYTE_KIND[b] == SPACE else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class Encoder:
    """Encodes texts without special tokens; the strings of special tokens count as ordinary text."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        normalizer = self.tokenizer.normalizer
        #: Whether the tokenizer itself turns capitals into small letters and white space into spaces.
        self.folds = normalizer is not None and normalizer.normalize_str("A\nZ") == "a z"
        self.wide = self.tokenizer.get_vocab_size() > 1 << 16
        self.number: dict[bytes, int] = {}
        self.held = 0
        self.begin, self.length, self.flat, self.uses = (np.zeros(0, np.int64) for _ in range(4))

    def forget(self) -> None:
        """Keep only the pieces that came again; if these are many too, none."""
        again = self.uses > 1
        if again.sum() * 2 > len(again):
            again[:] = False
        kept = [piece for piece, i in self.number.items() if again[i]]
        self.flat, self.length = self.flat[np.repeat(again, self.length)], self.length[again]
        self.begin, self.uses = np.cumsum(self.length) - self.length, np.zeros(len(kept), np.int64)
        self.number = dict(zip(kept, range(len(kept))))
        self.held = sum(map(len, kept)) + PIECE_BYTES * len(kept)

    def learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces, each by itself."""
        ids, length = [self.flat], [self.length]
        texts = [piece.decode() for piece in pieces]
        runs = [texts[i : i + 1000] for i in range(0, len(texts), 1000)]
        for run, found in zip(runs, self.tokenizer.encode_batch(runs, is_pretokenized=True, add_special_tokens=False)):
            ids.append(np.array(found.ids, np.int64))
            length.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(run)))
        self.number.update(zip(pieces, range(len(self.length), len(self.length) + len(pieces))))
        self.held += sum(map(len, pieces)) + PIECE_BYTES * len(pieces)
        self.flat, self.length = np.concatenate(ids), np.concatenate(length)
        self.begin = np.cumsum(self.length) - self.length
        self.uses = np.concatenate([self.uses, np.zeros(len(pieces), np.int64)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each; a null text has none."""
        data, offsets = utf8_bytes(texts)
        kind = BYTE_KIND[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ((kind[1:] == SPACE) & (kind[:-1] != SPACE)) | ((kind[1:] == MARK) & (kind[:-1] == LETTER))
        for first in {wide[0] for wide in WIDE_SPACES}:
            starts = np.flatnonzero(data == first)
            for wide in WIDE_SPACES:
                at = starts[starts < len(data) - len(wide)] if wide[0] == first else starts[:0]
                for shift, byte in enumerate(wide):
                    at = at[data[at + shift] == byte]
                cut[at + len(wide)] = False
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        if len(cuts) < 2:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        if self.folds:
            data = FOLDED[data]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.held > KEPT_BYTES:
            self.forget()
        if new := [piece for piece in distinct if piece not in self.number]:
            self.learn(new)
        which = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))
        self.uses[which] += 1
        which = which[coded.indices.to_numpy()]
        length = self.length[which]
        ends = np.cumsum(length)
        ids = self.flat[np.repeat(self.begin[which] - ends + length, length) + np.arange(ends[-1])]
        return ids, sums(length, np.searchsorted(cuts, offsets))


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer file's contents; one for another file is given up."""
    key = zlib.crc32(definition.encode())
    if key not in worker_cache:
        worker_cache.clear()
        pa.default_memory_pool().release_unused()
        worker_cache[key] = Encoder(definition)
    return worker_cache[key]


def write_token_table(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Encode every document, write the result to ``folder`` and read it back.

    Columns: doc_id; n_tokens, with the end id that closes each document; ids, which
    ``unpack_ids`` reads; part, the writing task; start, the ids before the document in its part.
    The written table fixes the order, so a task that runs again later reads the same offsets.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, start = encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in steps(batches, keep_cache=True):
            ids, count = own.encode(batch.column("text"))
            ends = np.cumsum(count)
            ids = np.insert(ids, ends, end_id).astype("<u4" if own.wide else "<u2")
            bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            values = pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer((bounds * ids.itemsize).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_tokens": count + 1, "ids": values, "part": np.full(len(count), part), "start": start + bounds[:-1]})
            start += int(bounds[-1])

    table = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, n_tokens long, ids binary, part long, start long")
    table.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def unpack_ids(batch: pa.RecordBatch) -> np.ndarray:
    """All ids of a token table's rows in one array; ids take two bytes if the vocabulary allows it."""
    data, total = b"".join(batch.column("ids").to_pylist()), pc.sum(batch.column("n_tokens")).as_py()
    return np.frombuffer(data, f"<u{len(data) // total}").astype("<u4", copy=False)


def part_starts(table: DataFrame) -> dict[int, int]:
    """Second pass of the prefix sum: the ids before each part, from one total for each part."""
    totals = sorted((r["part"], r["n"]) for r in table.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    starts, before = {}, 0
    for part, n in totals:
        starts[part] = before
        before += n
    return starts


def tokenizer_path(name: str, folder: str | None) -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
