"""Benchmark decontamination: find benchmark items in documents, allowing a few edits.

An item may differ from its copy by up to k edits. Cut into k + 1 pieces, at least one piece is then
in the copy unchanged. An Aho-Corasick automaton finds all exact pieces in a document; around each
hit, Myers' bit-parallel algorithm computes the edit distance of the item.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.text import read_documents, steps

#: Edits allowed for each character of an item.
ERROR_RATE = 0.05
#: Shorter pieces would be found everywhere, so short items allow fewer edits.
LEAST_PIECE = 12
#: Characters of benchmark text that are searched for at once.
BLOCK_CHARACTERS = 2_000_000


class Item(NamedTuple):
    item_id: int
    text: str
    edits: int


class Match(NamedTuple):
    item_id: int
    distance: int


def normalise(texts: pa.Array) -> pa.Array:
    """Small letters, and one space for each run of white space; null stays null."""
    return pc.utf8_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(texts), r"\s+", " "))


def edit_distance(item: str, window: str) -> int:
    """Fewest edits between the item and any part of the window (Myers, one big integer a column)."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = full, 0, len(item)
    best = now
    for c in window:
        equal = masks.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        more, less = down | (full & ~(across | up)), up & across
        now += bool(more & last) - bool(less & last)
        best = min(best, now)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | (full & ~(equal | down | more)), more & (equal | down)
    return best


class Finder:
    """Finds a block of items in texts."""

    def __init__(self, items: list[Item]) -> None:
        self.items = items
        places: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            cuts = [len(item.text) * i // (item.edits + 1) for i in range(item.edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(item.text[start:end], []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[Match]:
        """The items in the text, each with its smallest distance."""
        starts: dict[int, set[int]] = {}
        for end, (length, where) in self.automaton.iter(text):
            for number, offset in where:
                starts.setdefault(number, set()).add(end + 1 - length - offset)
        found = []
        for number, near in starts.items():
            item = self.items[number]
            if any(start >= 0 and text.startswith(item.text, start) for start in near):
                found.append(Match(item.item_id, 0))
                continue
            best, done = item.edits + 1, -1
            for start in sorted(near):
                if start + item.edits > done:  # else the last window covers this one
                    done = start + 3 * item.edits
                    best = min(best, edit_distance(item.text, text[max(0, start - item.edits) : done + len(item.text) + item.edits]))
            if best <= item.edits:
                found.append(Match(item.item_id, best))
        return sorted(found)


def finders(benchmark: DataFrame) -> Iterator[Finder]:
    """Finders for all items, each for a block of bounded size; null and empty items are left out."""
    block: list[Item] = []
    size = 0
    for batch in benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        text = normalise(pa.array([batch["text"]]))[0].as_py()
        if text:
            edits = max(0, min(int(ERROR_RATE * len(text)), len(text) // LEAST_PIECE - 1))
            block.append(Item(batch["item_id"], text, edits))
            size += len(text)
        if size >= BLOCK_CHARACTERS:
            yield Finder(block)
            block, size = [], 0
    if block:
        yield Finder(block)


def _search(finder: Finder, texts: pa.Array) -> list[list[Match]]:
    return [finder.find(text) if text else [] for text in normalise(texts).to_pylist()]


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and item in it: doc_id, item_id and distance in edits.

    Documents without an item, with a null text among them, give no row; repeated documents and
    repeated items give a row each.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, distance long"
    result = spark.createDataFrame([], schema)
    for finder in finders(benchmark):
        shared = spark.sparkContext.broadcast(finder.items)

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = Finder(shared.value)
            for batch in steps(batches):
                found = [(doc, *match) for doc, matches in zip(batch.column("doc_id").to_pylist(), _search(own, batch.column("text"))) for match in matches]
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["doc_id", "item_id", "distance"])

        result = result.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, schema))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item, columns unchanged."""
    for finder in finders(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(finder.items)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = Finder(shared.value)
            for batch in steps(batches):
                yield batch.filter(pa.array([not found for found in _search(own, batch.column("text"))]))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_items(read_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
