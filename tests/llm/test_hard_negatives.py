import math
import random

import pytest
from pyspark.sql import functions as F

from scoreboard.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, rank int"


def plain_negatives(rows, positives=5, negatives=10):
    """Every score computed and sorted, for rows with whole vectors and distinct ids."""
    whole = {r[0]: (r[1], [math.floor(256 * x) for x in r[2]]) for r in rows if r[0] is not None and r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])}
    out = []
    for anchor in [i for i in whole if i % 10 == 0]:
        label, vector = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in whole.items() if i != anchor)
        for score, positive in [(s, i) for s, i in scored if whole[i][0] == label][:positives]:
            fits = [(s, i) for s, i in scored if whole[i][0] != label and -30 * score <= -100 * s <= -90 * score][:negatives]
            out += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i) in enumerate(fits)]
    return sorted(out)


def made_up_rows(count, grouped):
    """Vectors made up for the test: close to a few centres or not, with ties, and odd ones."""
    rng = random.Random(count)
    centres = [[rng.gauss(0, 0.2) for _ in range(20)] for _ in range(4)]
    rows = []
    for i in range(count):
        centre = rng.choice(centres) if grouped else [0.0] * 20
        vector = [round(x + rng.gauss(0, 0.05 if grouped else 0.2), 1 if i % 3 else 6) for x in centre]
        rows.append((i, rng.randrange(4), vector, "x", 1))
    odd = [(10_000, None, [0.5] * 20), (10_010, 1, None), (10_020, 1, [0.5, None]), (10_030, 1, [float("nan")] * 20), (10_040, 2, [float("inf")] * 20), (None, 1, [0.5] * 20), (10_050, 3, []), (10_060, 3, [1.0, 1.0]), (10_070, 0, [0.1] * 30), (10_080, 99, [0.1] * 20)]
    return rows + [(*r, "x", 1) for r in odd]


@pytest.mark.parametrize("grouped", [True, False])
@pytest.mark.parametrize("at_once", [None, 700])
def test_negatives_equal_all_scores(spark, monkeypatch, grouped, at_once):
    if at_once:  # several searches, with tiny steps
        monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", at_once)
    rows = spark.createDataFrame(made_up_rows(300, grouped), SCHEMA).repartition(5)
    rows = rows.withColumn("embedding", F.col("embedding").cast("array<float>"))
    plain = [tuple(r) for r in rows.collect()]
    found = hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(plain)


def test_search_in_small_steps_equals_one_step(monkeypatch):
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(5)
    table = pa.table({"id": np.arange(400), "label": rng.integers(0, 3, 400), "vector": pa.array(list(rng.normal(0, 0.2, (400, 7)) + rng.integers(0, 2, (400, 1))))})
    rows = hard_negatives.read_vectors(table)
    anchors, results = rows.rows(slice(0, 40)), []
    for step in (400, 23):
        monkeypatch.setattr(hard_negatives, "PAIRS_AT_ONCE", 2000 if step == 23 else 1 << 20)
        task = hard_negatives.Search(anchors, np.full((40, 2), -np.inf), np.tile([np.inf, 60_000], (40, 1)), 4, False)
        for start in range(0, 400, step):
            task.add(rows.rows(slice(start, start + step)))
        task.prune()
        results.append(task.found.tolist())
    assert results[0] == results[1] and len(results[0][0]) > 200


def test_no_anchor_and_no_rows(spark):
    rows = spark.createDataFrame(made_up_rows(5, False), SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_repeated_anchor_is_no_partner_of_itself(spark):
    rows = [(0, 1, [1.0], "x", 1), (0, 1, [1.0], "x", 1), (1, 1, [1.0], "x", 1), (2, 2, [0.5], "x", 1)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 32768)]
