"""Implausible scores, chart values and the forecast, against plain numpy on small rows made up for the tests."""

import os
import random

import numpy as np
import pytest

from scoreboard.operators.effects import joint_effects
from scoreboard.plans import forecast, reviews
from tests.oracle import duck


def plain_effects(rows, bend):
    """Newton-like steps on all numbers at once."""
    players, items = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), 1 + len(players) + len(items)))
    for i, (player, item, _) in enumerate(rows):
        x[i, [0, 1 + players.index(player), 1 + len(players) + items.index(item)]] = 1
    y, ridge = np.array([r[2] for r in rows]), np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weight = np.ones(len(rows))
    for _ in range(2000):
        fit = np.linalg.solve(x.T @ (x * weight[:, None]) + ridge, x.T @ (weight * y))
        weight = np.ones(len(rows)) if bend is None else bend / np.maximum(np.abs(y - x @ fit), bend)
    return dict(zip(players, fit[1:])), dict(zip(items, fit[0] + fit[1 + len(players):]))


@pytest.mark.parametrize("bend", [None, 0.5])
def test_effects_reach_the_minimum(spark, bend):
    rng = random.Random(5)
    rows = [(p, c, 5 + 0.1 * p - 0.2 * c + rng.gauss(0, 0.3) - (4 if rng.random() < 0.05 else 0))
            for p in range(15) for c in range(9) if rng.random() < (0.7 if p else 0.2) for _ in range(2 if p == 3 else 1)]
    table = [("a", *r) for r in rows + rows[:4]] + [("b", 1, 1, 2.0), ("a", None, 1, 3.0), ("a", 1, 1, None)]
    obs = spark.createDataFrame(table, "season string, player long, chart long, missed double")
    players, items = joint_effects(obs, "season", "player", "chart", "missed", bend=bend)
    own, level = plain_effects(rows + rows[:4], bend)
    got = {r["player"]: r["player_effect"] for r in players.where("season = 'a'").collect()}
    charts = {(r["season"], r["chart"]): r["middle"] + r["item_effect"] for r in items.collect()}
    assert got == pytest.approx(own, abs=5e-3) and charts["b", 1] == pytest.approx(2)
    assert {c: v for (season, c), v in charts.items() if season == "a"} == pytest.approx(level, abs=5e-3)


def test_no_observations(spark):
    players, items = joint_effects(spark.createDataFrame([], "g string, p long, i long, v double"), "g", "p", "i", "v")
    assert players.isEmpty() and items.isEmpty()


def test_fair_values_never_fall_and_are_closest(spark):
    rng = random.Random(2)
    rows = [(season, i, float(rng.randint(0, 12)), rng.randint(0, 50) + 3 * i) for season in ("a", "b") for i in range(25)]
    found = reviews.fair_values(spark.createDataFrame(rows, "tournament_year string, chart_id long, hard double, points long"), "hard", "points").collect()
    assert len(found) == len(rows)
    for season in ("a", "b"):
        mine = [r for r in found if r["tournament_year"] == season]
        steps = sorted({r["hard"] for r in mine})
        sums = [[r["points"] for r in mine if r["hard"] == h] for h in steps]

        def mean(a, b):
            return np.mean([v for s in sums[a:b] for v in s])

        # The closest such function is the highest low mean around each value.
        expected = {h: max(min(mean(a, b) for b in range(i + 1, len(steps) + 1)) for a in range(i + 1)) for i, h in enumerate(steps)}
        assert all(r["fair_value"] == pytest.approx(expected[r["hard"]]) for r in mine)


def test_forecast_beats_expecting_no_gain(spark, test_data, tmp_path):
    sf, out = os.path.join(test_data, "sf0.1"), str(tmp_path / "out")
    found = {r["player_id"]: r for r in forecast.final_standings_forecast(spark, sf, out).collect()}
    final = dict(duck(sf).execute(forecast.FINAL_SONG_POINTS_SQL).fetchall())
    assert len(found) > 500 and set(found) <= set(final)
    assert all(r["forecast"] >= r["song_points"] for r in found.values())
    order = sorted((-r["forecast"], r["forecast_position"]) for r in found.values())
    assert [place for _, place in order] == sorted(place for _, place in order) and order[0][1] == 1
    error = np.mean([abs(r["forecast"] - final[p]) for p, r in found.items()])
    no_gain = np.mean([final[p] - r["song_points"] for p, r in found.items()])
    assert error < 0.5 * no_gain
    told = spark.read.parquet(f"{out}/errors").first()
    assert told["players"] > 50 and told["forecast_error"] < 0.5 * told["no_gain_error"]
