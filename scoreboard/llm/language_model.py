"""Language-model scoring with a weighted backoff automaton.

The states of the automaton are the words seen in training texts (and the start of a text). A state
has an arc for every word that followed it, with the smoothed log probability, and a failure arc to
the state without context, where every word has its own weight. Reading a text from left to right
means to take the arc of each word, or the failure arc and then the word's, and to add the weights.

The automaton grows with the corpus and is never in one place. Each block of documents asks for the
counts of its own contexts and word pairs; the requests are dealt out by context, counted over all
blocks, and answered; the block then builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.text import hash_strings, mix, read_documents, remainder, split_words, steps, sums

#: Bytes of text in a block.
BLOCK_BYTES = 8 << 20
#: The contexts that occur most are short words and the start of a text. The words that follow them are
#: counted in so many places, each with its own share.
SHORT_WORD, SHARES = 4, 16
#: Places that count, for each shuffle partition; each holds its share of all pairs in memory.
PLACES = 3
#: Added to every word's count.
ADDED = 0.1


def _packed(*arrays: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(arrays, protocol=5))


def _unpacked(data: bytes) -> tuple[np.ndarray, ...]:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(data))


class Layout(NamedTuple):
    """The contexts and word pairs of a block, ordered by the place that counts them.

    The last word number stands for the start of a text as a context and for its end as a successor.
    """

    before: np.ndarray
    after: np.ndarray
    #: Place and hash of each share of a context; where the shares of each word begin; their order.
    place: np.ndarray
    context: np.ndarray
    first: np.ndarray
    order: np.ndarray
    #: Context share and successor of each distinct pair, and the pair at each token.
    pair_context: np.ndarray
    pair_after: np.ndarray
    pair: np.ndarray


def lay_out(ids: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, shares: np.ndarray, places: int) -> Layout:
    edge = len(hashes) - 1
    before, after = np.insert(ids, offsets[:-1], edge), np.insert(ids, offsets[1:], edge)
    first = np.cumsum(shares) - shares
    share = np.arange(shares.sum()) - np.repeat(first, shares)
    context = mix(np.repeat(hashes, shares) + mix(share.astype(np.uint64)))
    place = (context % np.uint64(places)).astype(np.int64)
    order = np.lexsort((context, place))
    rank = np.argsort(order)
    own = rank[first[before] + (hashes[after] % shares[before].astype(np.uint64)).astype(np.int64)]
    code, pair = np.unique(own * (edge + 1) + after, return_inverse=True)
    return Layout(before, after, place[order], context[order], first, order, code // (edge + 1), code % (edge + 1), pair)


def _ask(places: int):
    """For each block, its requests to every place, and its texts as word numbers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(steps(batches, limit=BLOCK_BYTES)):
            words = split_words(batch.column("text"))
            hashes = np.append(hash_strings(words.vocabulary), np.uint64(1))
            short = np.append(pc.binary_length(words.vocabulary).to_numpy(zero_copy_only=False) <= SHORT_WORD, True)
            shares = np.where(short, SHARES, 1)
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False)
            found = lay_out(words.ids, words.offsets, hashes, shares, places)
            taught = np.repeat(~held_out, np.diff(words.offsets) + 1)
            times = np.bincount(found.pair[taught], minlength=len(found.pair_after))
            count = np.zeros(len(found.order), np.int64)
            count[found.first] = np.bincount(found.before[taught], minlength=len(hashes))
            count = count[found.order]
            followers = np.bincount(found.pair_context, minlength=len(count))
            successor = hashes[found.pair_after]
            cuts = np.searchsorted(found.place, np.arange(places + 1))
            pairs = np.searchsorted(found.pair_context, cuts)
            data = [_packed(batch.column("doc_id").to_numpy(zero_copy_only=False), held_out, words.offsets, words.ids.astype(np.uint32), hashes, shares.astype(np.uint8))]
            for a, b, c, d in zip(cuts, cuts[1:], pairs, pairs[1:]):
                data.append(_packed(found.context[a:b], count[a:b], followers[a:b].astype(np.uint32), successor[c:d].astype(np.uint32), (successor[c:d] >> np.uint64(32)).astype(np.uint8), times[c:d].astype(np.uint32)))
            yield pa.RecordBatch.from_pydict({"place": [((part >> 32) + number) % places, *range(places)], "block": [part + number] * len(data), "asks": [False] + [True] * places, "data": data})

    return rows


def _answer(table: pa.Table) -> pa.Table:
    """Count all blocks' requests to one place; texts are passed on."""
    table = table.sort_by("block")
    texts, asked = table.filter(pc.invert(table["asks"])), table.filter(table["asks"])
    requests = [_unpacked(x) for x in asked["data"].to_pylist()]
    context, count, followers, low, high, times = (np.concatenate(x) for x in zip(*requests))
    distinct, which = np.unique(context, return_inverse=True)
    total = np.bincount(which, count, len(distinct)).astype(np.int64)
    code = np.repeat(which, followers) << 40 | high.astype(np.int64) << 32 | low.astype(np.int64)
    known, pair = np.unique(code, return_inverse=True)
    seen = np.bincount(pair, times, len(known)).astype(np.int64)
    kinds = np.bincount(known[seen > 0] >> 40, minlength=len(distinct))
    summary = np.array([total.sum(), (total > 0).sum(), (seen == 1).sum(), (seen == 2).sum()])
    ends, pair_ends = np.cumsum([len(x[0]) for x in requests]), np.cumsum([len(x[3]) for x in requests])
    data = [
        _packed(summary, total[which[b - len(x[0]) : b]].astype(np.uint32 if total.max(initial=0) < 1 << 32 else np.int64), kinds[which[b - len(x[0]) : b]].astype(np.uint32), seen[pair[d - len(x[3]) : d]].astype(np.uint32))
        for x, b, d in zip(requests, ends, pair_ends)
    ]
    answers = pa.table({"block": asked["block"], "place": asked["place"], "data": pa.array(data, pa.binary())})
    return pa.concat_tables([answers, pa.table({"block": texts["block"], "place": pa.array([-1] * len(texts), pa.int64()), "data": texts["data"]})])


def _score(table: pa.Table) -> pa.Table:
    """Build the block's part of the automaton and read its texts."""
    texts, *answers = [_unpacked(x) for x in table.sort_by("place")["data"].to_pylist()]
    doc_id, held_out, offsets, ids, hashes, shares = texts
    found = lay_out(ids.astype(np.int64), offsets, hashes, shares.astype(np.int64), len(answers))
    summary, count, kinds, seen = zip(*answers)
    tokens, distinct, once, twice = sum(summary).tolist()
    by_share = np.zeros((2, len(found.order)))
    by_share[:, found.order] = np.concatenate(count), np.concatenate(kinds)
    count, kinds, seen = by_share[0, found.first], np.add.reduceat(by_share[1], found.first), np.concatenate(seen)
    discount = once / (once + 2 * twice) if once and twice else 0.75
    alone = (count + ADDED) / (tokens + ADDED * (distinct + 1))
    failure = np.where(count > 0, discount * kinds / np.maximum(count, 1), 1)
    state = np.searchsorted(found.first, found.order[found.pair_context], "right") - 1
    backed = failure[state] * alone[found.pair_after]
    arc = np.log10(np.where(seen > 0, np.maximum(seen - discount, 0) / np.maximum(count[state], 1), 0) + backed)
    bounds = offsets + np.arange(len(offsets))
    return pa.table({
        "doc_id": pa.array(doc_id, pa.int64()), "held_out": held_out, "n_tokens": np.diff(bounds), "n_known": sums(count[found.after] > 0, bounds),
        "train_tokens": np.full(len(doc_id), tokens), "base_score": sums(np.log10(alone)[found.after], bounds), "score": sums(arc[found.pair], bounds),
    })


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per document: log10 probabilities of its text under single words and under the automaton.

    Texts with a tenth of the hash values are held out; all others are learned from. A null or
    empty text has one token, its end. Documents are read from a table, so that a task that runs
    again sees the same blocks.
    """
    places = PLACES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.coalesce(remainder("doc_id", 10) == 0, F.lit(False)).alias("held_out"), "text")
    asked = rows.mapInArrow(_ask(places), "place long, block long, asks boolean, data binary")
    answered = asked.groupBy("place").applyInArrow(_answer, "block long, place long, data binary")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return answered.groupBy("block").applyInArrow(_score, schema)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probabilities of every document."""
    return score_texts(read_documents(spark, base_dir))
