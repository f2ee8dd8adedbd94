"""Model jobs: recovery of known parameters and held-out accuracy."""

import os
import random

from pyspark.sql import functions as F

from scoreboard.operators.models import alternating_difficulty, ols_by_group
from scoreboard.plans import models
from scoreboard.plans.sql_inputs import with_inputs
from tests.oracle import duck


def test_alternating_fit_recovers_made_up_parameters(spark):
    # Made-up players and charts with known skill and difficulty.
    rnd = random.Random(3)
    skills = {p: 90 + rnd.uniform(-5, 5) for p in range(30)}
    diffs = {c: rnd.uniform(-4, 4) for c in range(20)}
    mean_d = sum(diffs.values()) / len(diffs)
    rows = [(p, c, skills[p] - diffs[c]) for p in skills for c in diffs if rnd.random() < 0.7]
    obs = spark.createDataFrame(rows, "player long, chart long, ex double")
    sk, df, iterations = alternating_difficulty(obs, "player", "chart", "ex", max_iter=60, tol=1e-7)
    got = {r["chart"]: r["difficulty"] for r in df.collect()}
    for c, d in diffs.items():
        assert abs(got[c] - (d - mean_d)) < 1e-3
    got_s = {r["player"]: r["skill"] for r in sk.collect()}
    for p, s in skills.items():
        assert abs(got_s[p] - (s - mean_d)) < 1e-3
    assert iterations < 60


def test_ols_by_group_exact_line(spark):
    rows = [(1, x, 10000 - 150 * x) for x in range(7, 16)] + [(2, 9, 9000), (2, 9, 9100)]
    df = spark.createDataFrame(rows, "g long, x long, y long")
    got = {r["g"]: r for r in ols_by_group(df, ["g"], "x", "y").collect()}
    assert set(got) == {1}
    assert abs(got[1]["slope"] + 1.5) < 1e-12 and abs(got[1]["intercept"] - 100) < 1e-9
    assert abs(got[1]["r2"] - 1) < 1e-12


def test_prediction_of_unplayed_charts_and_held_out_songs(spark, test_data):
    rows = models.ex_prediction_model(spark, os.path.join(test_data, "sf0.01")).toPandas()
    unplayed, played = rows[rows.max_ex.isna()], rows[rows.max_ex.notna()]
    assert len(unplayed) > 20 and unplayed.prediction.between(0, 105).all()
    assert len(played) > 100
    rmse = ((played.prediction - played.max_ex) ** 2).mean() ** 0.5
    assert rmse < 0.85 * played.max_ex.std()


def test_recommendations(spark, test_data, tmp_path):
    sf = os.path.join(test_data, "sf0.01")
    out = str(tmp_path / "out")
    found = models.chart_recommendations(spark, sf, out).toPandas()
    errors = spark.read.parquet(f"{out}/errors").first()
    assert errors["pairs"] > 500 and errors["estimate_error"] < 0.9 * errors["chart_mean_error"]
    con = duck(sf)
    best = con.execute(with_inputs() + """SELECT player_id, max(points) AS points FROM feed_scores
        WHERE points IS NOT NULL GROUP BY player_id, chart_id""").df()
    points = best.groupby("player_id")["points"].apply(lambda p: sorted(p, reverse=True)[:75])
    assert set(found["player_id"]) == set(points.index)
    played = set(con.execute("SELECT DISTINCT player_id, chart_id FROM score_feed").fetchall())
    value = dict(con.execute(with_inputs() + """SELECT chart_id, points FROM catalog_cur
        WHERE tournament_year = '2025'""").fetchall())
    for player, rows in found.groupby("player_id"):
        rows, top = rows.sort_values("place"), points[player]
        assert rows["place"].tolist() == list(range(1, 11))
        assert rows["expected_gain"].is_monotonic_decreasing
        for r in rows.itertuples():
            assert (player, r.chart_id) not in played and 0 <= r.expected_points <= value[r.chart_id]
            after = sum(sorted([*top, r.expected_points], reverse=True)[:75])
            assert r.song_points == sum(top) and abs(after - sum(top) - r.expected_gain) < 1e-6
