import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from scoreboard.llm import fingerprints

#: Texts made up for these tests.
ODD = [None, "", "  \n", "one", "One  two", "one two three", "x" * 50, "Ä ö ü ß", "a b c a b c a b c a b c"]


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().replace(b"\t", b" ").replace(b"\n", b" ").split(b" ") if w]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values):
    root = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 2 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_fingerprints_equal_plain_ones(monkeypatch):
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choices("red green blue Grey ocean".split(), k=rng.randint(1, 80))) for _ in range(60)]
    texts.append(" ".join(str(rng.random()) for _ in range(3000)))
    want = [plain_fingerprint(t) for t in texts]
    monkeypatch.setattr(fingerprints, "SHINGLES_AT_ONCE", 37)
    assert fingerprints.fingerprints(pa.array(texts)).tolist() == want


def near_values(rng, crowded):
    """Random 64-bit values, and others that differ from them in a few bits."""
    values = [0, (1 << 64) - 1, 1 << 63]
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(crowded if len(values) < 10 else 4):
            other = base
            for _ in range(rng.randint(0, 3)):
                other ^= 1 << rng.randrange(64)
            values.append(other)
    return values


@pytest.mark.parametrize("crowd", [64, 3])
def test_links_equal_all_pairs(spark, monkeypatch, crowd):
    rng = random.Random(crowd)
    values = sorted(set(near_values(rng, 400)))
    monkeypatch.setattr(fingerprints, "CROWD", crowd)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    batches = np.array_split(np.array(signed), 5)
    rows = spark.createDataFrame([(v,) for part in batches for v in part.tolist()], "fingerprint long")
    from scoreboard.llm.graph import components
    found = {r["node"]: r["root"] for r in components(fingerprints.link_fingerprints(rows)).collect()}
    want = plain_groups(values)
    got = [found.get(v, v) for v in signed]
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_members_of_a_crowded_cell_over_several_batches():
    cell = np.repeat([1, 2, 3], [2, 500, 2])
    node = np.concatenate([[0, 1], np.arange(500) * 7, [0, 3]])
    batches = [pa.RecordBatch.from_pydict({"cell": cell[i : i + 90], "fingerprint": node[i : i + 90]}) for i in range(0, len(cell), 90)]
    rows = [r for b in fingerprints.link_in_cells(iter(batches)) for r in b.to_pylist()]
    assert {r["a"] for r in rows if r["b"] is None} == set(range(0, 3500, 7))
    assert [(r["a"], r["b"]) for r in rows if r["b"] is not None] == [(0, 1), (0, 3)]


def test_groups_of_odd_documents(spark):
    copies = "the quick brown fox jumps over the lazy dog and runs far away"
    rows = [(i + 1, t, "x") for i, t in enumerate(ODD)] + [(50, copies, "x"), (40, copies.upper(), None), (40, copies, "y"), (None, copies, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = fingerprints.group_documents(docs).collect()
    assert len(found) == len(rows)
    group = {r["doc_id"]: r["component_id"] for r in found}
    assert group[50] == group[40] == group[None] == 40
    assert group[1] == group[2] == group[3] == 1 and {r["fingerprint"] for r in found if r["doc_id"] in (1, 2, 3)} == {"0" * 16}
    assert fingerprints.group_documents(docs.limit(0)).count() == 0
