"""A hand-built pair of seasons with results worked out by hand.

One made-up player; 2023 ends on 2023-06-19, 2024 has no cutoff; song
points use k = 3.  Every value below follows from the rows by hand.
"""

import datetime as dt

import pytest

from scoreboard.plans import base, levels, rankings, season, timeline
from scoreboard.sources import schemas as S

# season, id, chart points, meter, title
CHARTS = [("2023", 1, 1000, 7, "Alpha"), ("2023", 2, 1000, 7, "Bravo"),
          ("2023", 3, 1000, 7, "Charlie"), ("2023", 4, 1000, 7, "Delta"),
          ("2023", 5, 2000, 8, "Echo"), ("2023", 6, 3000, 9, "Foxtrot"),
          ("2023", 7, 4000, 10, "Golf"), ("2024", 1, 1100, 7, "Hotel"),
          ("2024", 2, 2000, 8, "India"), ("2024", 123, 5000, 11, "Juliet"),
          ("2024", 1234, 5000, 11, "Kilo")]
# season, chart, dateAdded, ex, points, fantasticPlus, is the site's top score
SUBMISSIONS = [
    ("2023", 1, "2023-03-18T10:00:00.000Z", 9000, 800, 100, False),
    ("2023", 1, "2023-03-19T10:00:00.000Z", 9995, 990, 150, True),
    ("2023", 1, "2023-03-20T10:00:00.000Z", 8500, 700, 90, False),
    ("2023", 2, "2023-03-18T11:00:00.000Z", 9995, 990, 140, True),
    ("2023", 3, "2023-03-19T11:00:00.000Z", 9500, 900, 120, True),
    ("2023", 4, "2023-06-19T23:59:59.999Z", 9500, 900, 110, True),
    ("2023", 5, "2023-03-19T12:00:00.000Z", 8000, 1200, 200, False),
    ("2023", 5, "2023-06-20T00:00:00.000Z", 9900, 1950, 300, True),
    ("2023", 7, "2023-03-20T11:00:00.000Z", 7000, 2000, 250, True),
    ("2024", 1, "2024-03-16T10:00:00.000Z", 10000, 1100, 160, True),
    ("2024", 2, "2024-03-16T11:00:00.000Z", 8008, 1210, 210, False),
    ("2024", 2, "2024-03-17T10:00:00.000Z", 8009, 1211, 211, True),
    ("2024", 123, "2024-03-17T11:00:00.000Z", 7500, 3000, 400, True),
    ("2024", 1234, "2024-04-18T10:00:00.000Z", 7600, 3100, 410, True),
]
PLAYER = 7


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("fixture")
    exports, catalog = [], []
    for i, year in enumerate(["2023", "2024"]):
        entries = []
        for y, cid, pts, meter, title in CHARTS:
            if y != year:
                continue
            subs = [(d, 1, fa, ex, p) for yy, c, d, ex, p, fa, _ in SUBMISSIONS if (yy, c) == (y, cid)]
            tops = [(d, 1, fa, ex, p) for yy, c, d, ex, p, fa, t in SUBMISSIONS
                    if (yy, c) == (y, cid) and t]
            entries.append((cid, pts, 1, title, "", "Artist", "Pack", "Author", "", "Hard", meter,
                            120.0, 180.0, False, tops[0] if tops else None, subs))
            catalog.append((y, cid, pts, 1, title, "", "Artist", "Pack", "Author", "", "Hard",
                            meter, 120.0, 180.0, False, dt.datetime(int(y), 1, 1)))
        exports.append((100 + i, PLAYER, year, dt.datetime(int(year), 9, 1), f"{year}.json", entries))
    spark.createDataFrame(exports, S.SCORE_EXPORTS).write.parquet(str(root / "score_exports.parquet"))
    spark.createDataFrame(catalog, S.CHART_CATALOG).write.parquet(str(root / "chart_catalog.parquet"))
    spark.createDataFrame([("2023", "Open 2023", dt.date(2023, 2, 18), dt.date(2023, 6, 19)),
                           ("2024", "Open 2024", dt.date(2024, 3, 8), None)],
                          S.SEASONS).write.parquet(str(root / "seasons.parquet"))
    return str(root)


def by_season(df, col):
    return {r["tournament_year"]: r[col] for r in df.collect()}


def test_headline_figures(spark, folder):
    rep = {r["tournament_year"]: r for r in season.season_report_frame(spark, folder, k=3).collect()}
    assert rep["2023"]["max_ex"] == 99.95 and rep["2024"]["max_ex"] == 100.0
    assert (rep["2023"]["total_points"], rep["2024"]["total_points"]) == (5780, 8411)
    assert (rep["2023"]["song_points"], rep["2024"]["song_points"]) == (3980, 7311)
    assert (rep["2023"]["session_count"], rep["2024"]["session_count"]) == (4, 3)
    assert (rep["2023"]["fa_plus_steps"], rep["2024"]["fa_plus_steps"]) == (1160, 1391)
    assert (rep["2023"]["submission_count"], rep["2024"]["submission_count"]) == (8, 5)


def test_season_delta(spark, folder):
    got = {r["metric"]: r["difference"] for r in season.season_delta(spark, folder, k=3).collect()}
    assert got == {"song_points": 3331, "fa_plus_steps": 231}


def test_rankings(spark, folder):
    hi = rankings.highest_ex_plays(spark, folder).collect()
    assert sorted((r["tournament_year"], r["title"]) for r in hi) == [
        ("2023", "Alpha"), ("2023", "Bravo"), ("2024", "Hotel")]
    top = rankings.top_ex_per_level(spark, folder).collect()
    assert sum(r["tournament_year"] == "2023" for r in top) == 5
    assert sum(r["tournament_year"] == "2024" for r in top) == 4
    assert sorted(r["rank"] for r in top if (r["tournament_year"], r["level"]) == ("2023", 7)) == [
        1, 1, 3, 3]


def test_progression(spark, folder):
    got = {(r["tournament_year"], str(r["date_played"])): r["running_sp"] for r in
           timeline.song_points_progression_frame(spark, folder, k=3).collect()}
    assert got == {("2023", "2023-03-18"): 1790, ("2023", "2023-03-19"): 3180,
                   ("2023", "2023-03-20"): 4190, ("2023", "2023-06-19"): 4190,
                   ("2024", "2024-03-16"): 2310, ("2024", "2024-03-17"): 5311,
                   ("2024", "2024-04-18"): 7311}


def test_level_statistics_and_delta(spark, folder):
    mins = {(r["tournament_year"], r["level"]): r["min_ex"] for r in
            levels.min_ex_per_level(spark, folder).collect()}
    avgs = {(r["tournament_year"], r["level"]): r["avg_ex"] for r in
            levels.avg_ex_per_level(spark, folder).collect()}
    maxs = {(r["tournament_year"], r["level"]): r["max_ex"] for r in
            levels.max_ex_per_level(spark, folder).collect()}
    assert (mins[("2023", 7)], avgs[("2023", 7)], maxs[("2023", 7)]) == (95.0, 97.475, 99.95)
    assert (mins[("2023", 10)], avgs[("2023", 10)], maxs[("2023", 10)]) == (70.0, 70.0, 70.0)
    assert avgs[("2024", 8)] == 80.09 and avgs[("2024", 11)] == 75.5
    delta = {r["level"]: r for r in levels.level_delta(spark, folder).collect()}
    assert set(delta) == {7, 10}
    assert delta[7]["min_ex_diff"] == pytest.approx(5)
    assert delta[7]["avg_ex_diff"] == pytest.approx(2.525)
    assert delta[7]["max_ex_diff"] == pytest.approx(0.05)
    assert delta[10]["min_ex_diff"] is None and delta[10]["avg_ex_diff"] is None


def test_base_table_and_reconciliation(spark, folder):
    bt = {r["id"]: r for r in base.base_table_frame(spark, folder).collect()}
    assert sum(k.startswith("2023") for k in bt) == 6 and sum(k.startswith("2024") for k in bt) == 4
    alpha = bt["2023001"]
    assert (alpha["num_submissions"], alpha["min_ex"], alpha["avg_ex"], alpha["max_ex"]) == (
        3, 85.0, 91.65, 99.95)
    assert (alpha["min_points"], alpha["avg_points"], alpha["max_points"]) == (700, 830.0, 990)
    assert bt["2024002"]["avg_ex"] == 80.09
    assert "2024123" in bt and "20241234" in bt
    rec = {r["tournament_year"]: (r["best_score_rows"], r["base_table_rows"], r["matches"])
           for r in base.reconcile_counts(spark, folder).collect()}
    assert rec == {"2023": (5, 6, False), "2024": (4, 4, True)}
