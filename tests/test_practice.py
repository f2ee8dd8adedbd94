"""Forms, strengths, overtakes and the open dataset, against plain Python on small rows made up for the tests."""

import itertools
import os
import random
import re

import numpy as np
import pytest

from scoreboard.operators.models import order_strengths
from scoreboard.operators.ranking import count_overtakes
from scoreboard.plans import base, publish, season
from scoreboard.plans.practice import split_runs


def test_runs_have_the_least_cost():
    rng = np.random.default_rng(2)
    for case in range(60):
        n = int(rng.integers(1, 11))
        values = rng.normal(0, 0.1, n) + np.repeat(rng.normal(0, 1, 4), 3)[:n]
        if case % 6 == 0:
            values = np.round(values)
        fee = 3 * (np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0) * np.log(n)

        def cost(cuts):
            return sum(np.var(values[a:b]) * (b - a) + fee for a, b in zip((0, *cuts), (*cuts, n)))

        splits = [cuts for size in range(n) for cuts in itertools.combinations(range(1, n), size)]
        found = tuple(split_runs(values)[1:])
        least = min(map(cost, splits))
        assert cost(found) <= least + 1e-9
        assert len(found) == min(len(c) for c in splits if cost(c) <= least + 1e-9)


def test_long_series_with_one_change():
    values = np.random.default_rng(0).normal(0, 0.1, 400)
    values[150:] += 1
    assert split_runs(values) == [0, 150]


def plain_strengths(bests):
    """Newton's method on the whole sum at once."""
    players = sorted({p for p, _, _ in bests})
    s = np.zeros(len(players))
    for _ in range(100):
        slope, bend = -s.copy(), np.eye(len(s))
        for player, chart, best in bests:
            behind = [players.index(p) for p, c, b in bests if c == chart and b <= best]
            chance = np.zeros(len(s))
            chance[behind] = np.exp(s[behind]) / np.exp(s[behind]).sum()
            slope[players.index(player)] += 1
            slope -= chance
            bend += np.diag(chance) - np.outer(chance, chance)
        step = np.linalg.solve(bend, slope)
        s += step * min(1, 1 / np.abs(step).max()) if np.abs(step).max() > 0 else step
    return dict(zip(players, s))


def test_strengths_reach_the_maximum(spark):
    rng = random.Random(4)
    bests = [(p, c, min(100, int(rng.gauss(50 + 3 * p, 15)))) for p in range(14) for c in range(9) if rng.random() < (0.9 if p else 0.2)]
    rows = [("a", *r) for r in bests] + [("b", 1, 1, 50), ("b", 2, 1, 50), ("c", 1, 1, 9)]
    found = order_strengths(spark.createDataFrame(rows, "season string, player long, chart long, best long"), ["season"], "player", "chart", "best").collect()
    got = {(r["season"], r["player"]): r["s"] for r in found}
    for player, s in plain_strengths(bests).items():
        assert got["a", player] == pytest.approx(s, abs=5e-3)
    assert got["b", 1] == pytest.approx(0, abs=1e-6) == got["b", 2] and got["c", 1] == pytest.approx(0, abs=1e-6)


def test_overtakes_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = [(w, i, rng.randint(0, 40), rng.randint(0, 60)) for w in (1, 2) for i in range(150)] + [(3, 1, 0, 0)]
    found = count_overtakes(spark.createDataFrame(rows, "week int, player int, was long, points long"), ["week"], "was", "points").collect()
    assert len(found) == len(rows)
    for r in found:
        others = [o for o in rows if o[0] == r["week"]]
        assert r["overtook"] == sum(o[2] > r["was"] and o[3] < r["points"] for o in others)
        assert r["overtaken_by"] == sum(o[2] < r["was"] and o[3] > r["points"] for o in others)


def scans(df, table):
    plan = df._jdf.queryExecution().optimizedPlan().toString(), df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan[1].splitlines() if "FileScan" in line and table in line]


def test_only_the_seasons_asked_for_are_read(spark, test_data):
    sf = os.path.join(test_data, "sf0.001")
    for df, years in ((season.season_delta(spark, sf), ("2023", "2024")), (base.level_distribution(spark, sf, [("2024", 15)]), ("2024",))):
        found = scans(df, "score_exports")
        assert found
        for line in found:
            pushed = re.search(r"PushedFilters: \[(.*?)\], ReadSchema", line)[1]
            assert "tournament_year" in pushed and all(year in pushed for year in years)


def test_slices_come_in_ascending_order(spark, test_data):
    rows = base.level_distribution(spark, os.path.join(test_data, "sf0.01")).collect()
    order = [(r["tournament_year"], r["level"], -1 if r["max_ex"] is None else r["max_ex"]) for r in rows]
    assert len(order) > 100 and order == sorted(order)


def test_open_scores_name_nobody(spark, test_data, tmp_path):
    sf = os.path.join(test_data, "sf0.01")
    first, again, other = (publish.publish_open_scores(spark, sf, str(tmp_path / name), secret=secret)
                           for name, secret in (("a", "one"), ("b", "one"), ("c", "two")))
    people = {r[0] for r in first.select("person").distinct().collect()}
    assert people == {r[0] for r in again.select("person").distinct().collect()}
    assert not people & {r[0] for r in other.select("person").distinct().collect()}
    assert first.count() == other.count() and {len(p) for p in people} == {64}
    assert sorted(first.columns) == sorted(["person", "country", "tournament_year", "chart_id", "week", "clear_type", "fantastic_plus", "ex", "points"])
    assert first.where("weekday(week) <> 0").isEmpty()


def test_person_code_is_an_hmac(spark):
    import hashlib
    import hmac
    found = spark.range(42, 43).select(publish.person_code("id", "secret for this test")).first()[0]
    key = hashlib.sha256(b"secret for this test").digest()
    assert found == hmac.new(key, b"42", "sha256").hexdigest()
