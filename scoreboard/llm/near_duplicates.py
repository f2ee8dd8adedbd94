"""Jaccard join of documents on word shingles, as connected groups.

Equal sets count as one. Similar sets differ in few shingles: dealt over a little more parts than
that by hash, they agree in at least one whole part. The parts' digests are the keys of an inverted
index, whose lists tie sets that may be similar into clusters. A tie is dropped if short sketches of
its two sets prove that they differ too much, so that parts which agree by chance do not add up to
clusters that grow with the corpus. Short lists give all their pairs. Longer ones are left out for
sets that have rarer parts enough; otherwise they give just as many ties as connect their sets, so
the number of ties grows with the sets and not with the square of a list. Within a cluster the join is exact:
sets are met by size, index lists are entered behind the sets that are too small and skipped by
position, and once a set is linked to a similar one, all that is already known about that one's
group is taken over instead of being computed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.llm.graph import components
from scoreboard.llm.text import hash_strings, mix, read_documents, split_words, steps, utf8_bytes
from scoreboard.session import run_folder

#: Words of a shingle, unless others are asked for.
WORDS = 3
#: Sets are linked when their intersection has at least this percentage of their union, likewise.
PERCENT = 90
#: Clusters of more sets, or of more shingles in all, are joined in pairs of blocks of half this size.
CLUSTER_SETS = 20_000
CLUSTER_SHINGLES = 1_000_000
#: Sets that share a part give all their pairs up to this number.
PART_SETS = 4
#: More are compared where they meet, up to this number; beyond it they are tied in a row, unseen.
SPAN_SETS = 2048
#: The low bits of a node that say how many of its common parts a set can do without.
SPARE = 255


def shingle_sets(texts: pa.Array, width: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct shingle of each text, the text's row and the shingle's hash, sorted by both.

    A text with fewer words than a shingle has all of them as its only one.
    """
    words = split_words(texts)
    row, count = words.row_of_each(), np.diff(words.offsets)
    word = hash_strings(words.vocabulary)[words.ids] if len(words.ids) else np.zeros(0, np.uint64)
    start = np.flatnonzero(row[: len(row) - width + 1] == row[width - 1 :]) if len(row) >= width else np.zeros(0, np.int64)
    value = np.zeros(len(start), np.uint64)
    for shift in range(width):
        value = mix(value + word[start + shift] + np.uint64(1))
    short = np.flatnonzero((count > 0) & (count < width))
    few = np.full(len(short), 7, np.uint64)
    for shift in range(width - 1):
        more = count[short] > shift
        few[more] = mix(few[more] + word[words.offsets[short[more]] + shift] + np.uint64(3))
    row, value = np.concatenate([row[start], short]), np.concatenate([value, few])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _levels(largest: int, percent: int) -> np.ndarray:
    """Bounds of size classes so wide that similar sets lie in the same class or in neighbouring ones."""
    bounds = [1]
    while len(bounds) < 3 or bounds[-3] <= largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def size_classes(size: np.ndarray, percent: int) -> np.ndarray:
    """The own size class of each set, and the next: two sets that may be similar have one in common."""
    own = np.searchsorted(_levels(int(size.max(initial=1)), percent), size, "right") - 1
    return np.stack([own, own + 1])


def part_digests(row: np.ndarray, value: np.ndarray, size: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and digests of the sets' parts, for the own size class (0) and the next (1), and which it is."""
    return deal_parts(row, value, size, percent)[:3]


def deal_parts(row: np.ndarray, value: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``part_digests`` gives, and for both classes how many parts each set can do without.

    Similar sets meet in the class above the smaller one, so its largest set bounds how many shingles
    differ. They agree in two parts at least. If all these are empty they say little, but then no more
    parts are filled than shingles may differ. Such sets also get a digest for each of their first
    shingles, as many as make sure that similar sets share one. Some spare parts make up for the empty
    ones, so that this is rare.

    Similar sets agree in all filled parts but those that differ. If each leaves out one less of its
    most common parts than that, the rarest one on which they agree is still there.
    """
    bounds = _levels(int(size.max(initial=1)), percent)
    spare = 5 * np.exp(-percent / (100 - percent))
    rows, digests, sides, without = [], [], [], []
    spread, mixed = mix(value ^ np.uint64(0x5851F42D4C957F2D)), mix(value)
    for step, level in enumerate(size_classes(size, percent)):
        differ = (bounds[level] - 1) * (100 - percent) // percent
        parts = np.where((size + 1) * (100 - percent) >= percent, differ + 2 + (differ * spare).astype(np.int64), 0)
        base = np.cumsum(parts) - parts
        used = parts[row] > 0
        cell = base[row[used]] + (spread[used] % parts[row[used]].astype(np.uint64)).astype(np.int64)
        total, filled = np.zeros(parts.sum(), np.uint64), np.bincount(cell, minlength=parts.sum()) > 0
        np.add.at(total, cell, mixed[used])
        owner = np.repeat(np.arange(len(size)), parts)
        name = (level[owner] << 32 | (np.arange(len(owner)) - base[owner])).astype(np.uint64)
        rows.append(owner[filled])
        digests.append(mix(total[filled] + mix(name[filled] + np.uint64(11))))
        over = np.bincount(owner[filled], minlength=len(size)) - differ
        few = over <= 0
        without.append(np.maximum(over - 1, 0))
        first = np.arange(len(row)) - (np.cumsum(size) - size)[row] <= (size - -(-size * percent // 100))[row]
        chosen = few[row] & used & first
        rows.append(row[chosen])
        digests.append(mix(mixed[chosen] + mix(level[row[chosen]].astype(np.uint64) + np.uint64(13))))
        sides.append(np.full(len(rows[-2]) + len(rows[-1]), step))
    return np.concatenate(rows).astype(np.int64), np.concatenate(digests), np.concatenate(sides), np.stack(without)


def _set_keys(value: np.ndarray, size: np.ndarray, salt: int) -> np.ndarray:
    """A number for each set that depends on nothing but its shingles."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value + np.uint64(salt)), dtype=np.uint64)])
    ends = np.cumsum(size)
    return (total[ends] - total[ends - size]).view(np.int64)


def class_nodes(key: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """The two nodes of each set, one for each of its size classes.

    Sets are tied to each other within a class only, so that chance ties cannot add up to clusters of
    sets of all sizes. The bits of ``SPARE`` are zero.
    """
    return mix(mix(key.view(np.uint64)) + size_classes(size, percent).astype(np.uint64)).view(np.int64) & ~SPARE


def sketch_sets(row: np.ndarray, value: np.ndarray, size: np.ndarray) -> pa.Array:
    """For each set, bits that say whether an odd number of its shingles fall there.

    A shingle that only one of two sets has changes one bit, so the sets differ in at least as many
    shingles as their sketches in bits. Larger sets have longer sketches, of a power of two of bits.
    """
    width = 1 << np.ceil(np.log2(np.maximum(size, 64))).astype(np.int64)
    ends = np.cumsum(width)
    bit = (ends - width)[row] + (mix(value ^ np.uint64(0x2545F4914F6CDD1D)) % width[row].astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(bit, minlength=width.sum()) & 1).astype(bool), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.concatenate([[0], ends // 8]).astype(np.int32)), pa.py_buffer(bits)])


def may_be_similar(size: tuple[np.ndarray, np.ndarray], sketch: tuple[pa.Array, pa.Array], percent: int) -> np.ndarray:
    """Which pairs of sets their sizes and sketches do not rule out."""
    total = size[0] + size[1]
    possible = 100 * np.minimum(*size) >= percent * np.maximum(*size)
    data, offsets = zip(*map(utf8_bytes, sketch))
    widths = np.stack([np.diff(o) for o in offsets])
    for pair in np.unique(widths[:, possible], axis=1).T:
        rows = np.flatnonzero(possible & (widths == pair[:, None]).all(0))
        # The longer sketch is folded to the length of the shorter one.
        one, other = (np.bitwise_xor.reduce(d[o[rows][:, None] + np.arange(w)].reshape(len(rows), -1, pair.min()), 1) for d, o, w in zip(data, offsets, pair))
        differ = np.bitwise_count(one ^ other).sum(1, dtype=np.int64)
        possible[rows] = (100 + percent) * differ <= (100 - percent) * total[rows]
    return possible


def _describe(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches):
        row, value = shingle_sets(batch.column("text"), words)
        size = np.bincount(row, minlength=batch.num_rows)
        key = _set_keys(value, size, 1)
        own, above = class_nodes(key, size, percent)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_shingles": size, "key": key, "more": _set_keys(value, size, 2),
            "own_node": own, "next_node": above, "sketch": sketch_sets(row, value, size)})


def _share_parts(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The parts of the texts' sets, each with the ``node`` of every different set that has it."""
    for batch in steps(batches):
        row, value = shingle_sets(batch.column("text"), words)
        size = np.bincount(row, minlength=batch.num_rows)
        key = _set_keys(value, size, 1)
        owner, digest, step, without = deal_parts(row, value, size, percent)
        node = class_nodes(key, size, percent) | np.minimum(without, SPARE)
        first = np.zeros(len(size), bool)
        first[np.unique(key, return_index=True)[1]] = True
        chosen = first[owner]
        yield pa.RecordBatch.from_pydict({"part": digest[chosen].view(np.int64), "node": node[step, owner][chosen]})


def shared_parts(part: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows of parts that several nodes have, and the number of these, from rows in order of part."""
    same = part[1:] == part[:-1]
    shared = (np.append(same, False) | np.append(False, same))[: len(part)]
    part, node = part[shared], node[shared]
    order = np.lexsort((node, part))
    part, node = part[order], node[order]
    new = np.ones(len(part), bool)
    new[1:] = (part[1:] != part[:-1]) | (node[1:] != node[:-1])
    part, node = part[new], node[new]
    _, at, times = np.unique(part, return_inverse=True, return_counts=True)
    several = times[at] > 1
    return part[several], node[several], times[at][several]


def tie_nodes(part: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes with a part in common, from rows in order of part, and whether they are few.

    All pairs of a part are given if it has few nodes. Those of a common part are tied in a row.
    """
    part, node, times = shared_parts(part, node)
    few = times <= PART_SETS
    pairs, sparse = [np.zeros((0, 2), np.int64)], [np.zeros(0, bool)]
    for shift in range(1, min(PART_SETS, times.max(initial=1))):
        start = np.flatnonzero((part[shift:] == part[:-shift]) & (few[shift:] | (shift == 1)))
        pairs.append(np.stack([node[start], node[start + shift]], 1))
        sparse.append(few[start])
    return np.concatenate(pairs), np.concatenate(sparse)


def _tie_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes (a, b) that share a part, from rows in order of part.

    A common part gives its nodes instead: a is the part, b the node, ``sets`` how many have it and
    ``without`` how many common parts the node can do without. A part's rows may lie in several batches.
    """

    def tie(part: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        part, node, times = shared_parts(part, node)
        common = times > PART_SETS
        pairs, _ = tie_nodes(part[~common], node[~common])
        none = np.zeros(len(pairs), np.int64)
        return pa.RecordBatch.from_pydict({
            "a": np.concatenate([pairs[:, 0] & ~SPARE, part[common]]), "b": np.concatenate([pairs[:, 1], node[common]]) & ~SPARE,
            "sets": np.concatenate([none, times[common]]), "without": np.concatenate([none, node[common] & SPARE])})

    part = node = np.zeros(0, np.int64)
    for batch in batches:
        part, node = np.concatenate([part, batch.column("part").to_numpy()]), np.concatenate([node, batch.column("node").to_numpy()])
        whole = np.searchsorted(part, part[-1:]).sum()
        yield tie(part[:whole], node[:whole])
        node = np.unique(node[whole:])
        part = np.repeat(part[-1:], len(node))
    yield tie(part, node)


def span_similar(size: np.ndarray, bits: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of sets that connect all those which their sizes and sketches allow to be similar.

    ``bits`` has a sketch in each row. There are fewer pairs than sets.
    """
    left, reached, pairs = np.arange(len(size)), [], [np.zeros((0, 2), np.int64)]
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        one = reached.pop()
        differ = np.bitwise_count(bits[left] ^ bits[one]).sum(1, dtype=np.int64)
        similar = (100 + percent) * differ <= (100 - percent) * (size[left] + size[one])
        similar &= 100 * np.minimum(size[left], size[one]) >= percent * np.maximum(size[left], size[one])
        found, left = left[similar], left[~similar]
        pairs.append(np.stack([np.full(len(found), one), found], 1))
        reached.extend(found)
    return np.concatenate(pairs)


def _span_parts(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Ties (a, b) that connect the sets of each part as far as they may be similar, from rows in order of part."""

    def span(rows: pa.RecordBatch) -> pa.RecordBatch:
        part, node, size = (rows.column(c).to_numpy() for c in ("part", "node", "n_shingles"))
        data, offsets = utf8_bytes(rows.column("sketch"))
        width, ties = np.diff(offsets), [np.zeros((0, 2), np.int64)]
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(part)]):
            # Longer sketches are folded to the length of the shortest one.
            short = width[start:end].min()
            bits = np.zeros((end - start, short), np.uint8)
            for length in set(width[start:end].tolist()):
                at = np.flatnonzero(width[start:end] == length)
                bits[at] = np.bitwise_xor.reduce(data[offsets[start + at][:, None] + np.arange(length)].reshape(len(at), -1, short), 1)
            ties.append(node[start + span_similar(size[start:end], bits.view(np.uint64), percent)])
        pairs = np.unique(np.concatenate(ties), axis=0)
        return pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    rest = None
    for batch in batches:
        if batch.num_rows:
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            part = rows.column("part").to_numpy()
            whole = int(np.searchsorted(part, part[-1]))
            if whole:
                yield span(rows.slice(0, whole))
            rest = rows.slice(whole)
    if rest is not None:
        yield span(rest)


def drop_common_parts(common: DataFrame) -> DataFrame:
    """The nodes (part, node) of common parts, without those parts that a node can do without.

    Every node leaves out its most common parts first; ``met`` is how many nodes are left in the part.
    """
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("sets"), "part"))
    needed = common.withColumn("place", place).where("place > without").select("part", "node")
    return needed.withColumn("met", F.count("*").over(Window.partitionBy("part"))).where("met > 1")


def link_sets(row: np.ndarray, value: np.ndarray, n: int, percent: int = PERCENT) -> np.ndarray:
    """Exact join of n sets, given as sorted (row, value): for each set, the number of its group."""
    size = np.bincount(row, minlength=n)
    by_size = np.argsort(size, kind="stable")
    place = np.argsort(by_size)
    _, code, times = np.unique(value, return_inverse=True, return_counts=True)
    rarity = np.empty(len(times), np.int64)
    rarity[np.argsort(times, kind="stable")] = np.arange(len(times))
    token, owner = rarity[code], place[row]
    order = np.lexsort((token, owner))
    token, owner, size = token[order], owner[order], size[by_size]
    begin = np.concatenate([[0], np.cumsum(size)])
    position = np.arange(len(token)) - begin[owner]
    prefix = size - -(-size * percent // 100) + 1
    indexed = np.flatnonzero(position < prefix[owner])
    indexed = indexed[np.lexsort((owner[indexed], token[indexed]))]
    key = token[indexed] * n + owner[indexed]
    group, marked = np.arange(n), np.zeros(len(times), bool)

    def similar(y: int, others: np.ndarray) -> np.ndarray:
        count = size[others]
        ends = np.cumsum(count)
        shared = np.add.reduceat(marked[token[np.repeat(begin[others] - ends + count, count) + np.arange(ends[-1])]].astype(np.int64), ends - count)
        return others[100 * shared >= percent * (size[y] + count - shared)]

    for y in range(n):
        own = token[begin[y] : begin[y + 1]]
        probe = own[: prefix[y]]
        least = np.searchsorted(size, -(-size[y] * percent // 100))
        start, end = np.searchsorted(key, probe * n + least), np.searchsorted(key, probe * n + y)
        length = np.maximum(end - start, 0)
        if not length.any():
            continue
        hit = indexed[np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())]
        x, here = owner[hit], np.repeat(np.arange(len(probe)), length)
        rest = np.minimum(size[x] - position[hit], size[y] - here)
        x, times_met = np.unique(x[(100 + percent) * rest >= percent * (size[x] + size[y])], return_counts=True)
        x = x[np.argsort(-times_met, kind="stable")]
        marked[own] = True
        width = 1
        while len(x):
            for found in similar(y, x[:width]):
                if group[found] != group[y]:
                    group[group == group[y]] = group[found]
            x = x[width:]
            x = x[group[x] != group[y]]
            width *= 8
        marked[own] = False
    return group[place]


def _join_cluster(table: pa.Table, words: int, percent: int) -> pa.Table:
    ids = table["doc_id"].to_numpy()
    group = link_sets(*shingle_sets(table["text"].combine_chunks(), words), len(ids), percent)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    linked = least[group] != ids
    return pa.table({"a": ids[linked], "b": least[group][linked]})


def deal_blocks(members: DataFrame) -> DataFrame:
    """The pairs of blocks (low, high) of its cluster ``root`` in which each set is joined.

    Similar sets meet in the class above that of the smaller one. A cluster in which no set is from the
    class below has none that do not meet elsewhere, and is left out.
    """
    load = F.greatest(F.count("*") / CLUSTER_SETS, F.sum("n_shingles") / CLUSTER_SHINGLES)
    blocks = members.groupBy("root").agg(F.ceil(2 * load).alias("blocks"), F.max("smaller").alias("needed")).where("needed").withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))
    dealt = members.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("first_id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    return dealt.select("first_id", "root", "n_shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def group_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id of its group.

    A text that is null or has no words has no shingles and a group of its own. Documents are read
    from a table; those with equal texts always share a group. Texts are linked when their shingles of
    ``words`` words overlap by ``percent`` (under 100).
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _describe(batches, words, percent)

    def share_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _share_parts(batches, words, percent)

    def join_cluster(table: pa.Table) -> pa.Table:
        return _join_cluster(table, words, percent)

    def check_ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "a_sketch"):
            size = batch.column("a_size").to_numpy(), batch.column("b_size").to_numpy()
            similar = may_be_similar(size, (batch.column("a_sketch"), batch.column("b_sketch")), percent)
            yield batch.select(["a", "b"]).filter(pa.array(similar))

    def span_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _span_parts(batches, percent)

    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    docs.mapInArrow(describe, "doc_id long, n_shingles long, key long, more long, own_node long, next_node long, sketch binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    # The parts are worked out in a pass of their own, as they would take as much disk as the texts.
    (docs.select("text").mapInArrow(share_parts, "part long, node long").repartition("part").sortWithinPartitions("part")
     .mapInArrow(_tie_parts, "a long, b long, sets long, without long").distinct().write.parquet(f"{folder}/ties"))
    ties = spark.read.parquet(f"{folder}/ties")
    columns = ("n_shingles", "own_node", "next_node")
    sets.where("n_shingles > 0").groupBy("key", "more").agg(F.min("doc_id").alias("first_id"), *[F.min(c).alias(c) for c in columns], F.first("sketch").alias("sketch")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    nodes = distinct.select("first_id", "n_shingles", "sketch", F.explode(F.array(F.struct(F.col("own_node").alias("node"), F.lit(False).alias("smaller")), F.struct(F.col("next_node").alias("node"), F.lit(True).alias("smaller")))).alias("in")).select("first_id", "n_shingles", "sketch", "in.*")
    checked = ties.where("sets = 0").select("a", "b")
    for end in ("a", "b"):
        checked = checked.join(nodes.select(F.col("node").alias(end), F.col("n_shingles").alias(f"{end}_size"), F.col("sketch").alias(f"{end}_sketch")), end)
    drop_common_parts(ties.where("sets > 0").select(F.col("a").alias("part"), F.col("b").alias("node"), "sets", "without")).write.parquet(f"{folder}/common")
    common = spark.read.parquet(f"{folder}/common")
    spanned = (common.where(F.col("met") <= SPAN_SETS).join(nodes, "node").select("part", "node", "n_shingles", "sketch")
               .repartition("part").sortWithinPartitions("part").mapInArrow(span_parts, "a long, b long"))
    before = F.lag("node").over(Window.partitionBy("part").orderBy("node"))
    in_a_row = common.where(F.col("met") > SPAN_SETS).select("node", before.alias("before")).where("before is not null")
    clusters = components(checked.mapInArrow(check_ties, "a long, b long").union(spanned).union(in_a_row))
    members = nodes.join(clusters, "node").select("first_id", "root", "n_shingles", "smaller")
    # Once stored, the size of this table is known, and Spark need not shuffle all texts to join a small one.
    deal_blocks(members).write.parquet(f"{folder}/members")
    dealt = spark.read.parquet(f"{folder}/members")
    groups = components(
        dealt.join(docs, dealt["first_id"] == docs["doc_id"]).select("root", "low", "high", "doc_id", "text")
        .groupBy("root", "low", "high").applyInArrow(join_cluster, "a long, b long"))
    named = distinct.join(groups, distinct["first_id"] == groups["node"], "left").select("key", "more", F.coalesce("root", "first_id").alias("component_id"))
    own = sets.select("doc_id", "n_shingles", "key", "more").join(named, ["key", "more"], "left")
    return own.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each group, the one with the smallest doc_id; columns unchanged.

    Documents without a doc_id all stay. Of rows with the same doc_id, one stays.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "dropped-documents")
    first = F.when(F.col("doc_id") == F.col("component_id"), 1).otherwise(0)
    # Far fewer documents are dropped than kept, so Spark can send their ids to the texts for much longer.
    (group_documents(docs, words, percent).where("doc_id is not null").groupBy("doc_id").agg(F.sum(first).alias("times"))
     .where("times <> 1").write.parquet(folder))
    others = spark.read.parquet(folder).withColumnRenamed("doc_id", "_other_id")
    result = docs.join(others, docs["doc_id"] == others["_other_id"], "left_anti")
    repeated = others.where("times > 1")
    return result if repeated.isEmpty() else result.union(docs.join(repeated, docs["doc_id"] == repeated["_other_id"], "left_semi").dropDuplicates(["doc_id"]))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return group_documents(read_documents(spark, base_dir))
