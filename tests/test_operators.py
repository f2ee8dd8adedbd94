"""Operators checked against brute-force versions on small rows with ties,
NULLs and repeated keys."""

import random

import pytest
from pyspark.sql import functions as F

from scoreboard.operators.catalog import catalog_current, duplicate_keys
from scoreboard.operators.checks import check_expectations, current_claims
from scoreboard.operators.cutoff import apply_cutoff
from scoreboard.operators.metrics import season_delta, session_count, song_points
from scoreboard.operators.progression import progression, sp_gain_days
from scoreboard.operators.ranking import position_in_many, rows_at_group_max, strict_position

SCOPE = ["player_id", "tournament_year"]


def brute_position(rows):
    out = {}
    for key, value in rows:
        part = [v for k, v in rows if k == key]
        if value is None:
            pos = 1 + sum(v is not None for v in part)
        else:
            pos = 1 + sum(v is not None and v > value for v in part)
        out.setdefault((key, value), pos)
    return out


@pytest.mark.parametrize("width", [1, 3, 1024])
def test_strict_position_matches_rank(spark, width):
    rnd = random.Random(width)
    rows = [(rnd.choice(["a", "b"]), rnd.choice([None, 0, 1, 2, 2, 5, 7, 9, 1023, 1024, 1025]))
            for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = strict_position(df, ["g"], "v", block_width=width).collect()
    want = brute_position(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r["position"] == want[(r["g"], r["v"])]


@pytest.mark.parametrize("width", [1, 3, 1 << 16])
def test_position_in_many_matches_rank(spark, width):
    rnd = random.Random(width)
    rows = [(rnd.choice(["a", "b"]), rnd.choice([None, 0, 1, 2, 2, 5, 7, 9, 70000]))
            for _ in range(200)] + [("c", None), ("c", None)]
    got = position_in_many(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", block_width=width)
    want = brute_position(rows)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((*r, want[r])) for r in rows)


def brute_progression(rows, k):
    """rows: (player, season, chart, day, points) -> {(player, season, day): (sp, members)}"""
    out = {}
    scopes = {(p, s) for p, s, _, _, _ in rows}
    for p, s in scopes:
        mine = [r for r in rows if (r[0], r[1]) == (p, s) and r[3] is not None]
        for d in sorted({r[3] for r in mine}):
            best = {}
            for _, _, c, day, pts in mine:
                if day <= d:
                    cur = best.get(c, "unset")
                    if cur == "unset" or cur is None or (pts is not None and pts > cur):
                        best[c] = pts if cur == "unset" or pts is not None else cur
            order = sorted(best.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))
            top = order[:k]
            vals = [v for _, v in top if v is not None]
            out[(p, s, d)] = (sum(vals) if vals else None, {c for c, _ in top})
    return out


def random_scores(seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append((rnd.choice([1, 2]), rnd.choice(["2023", "2024"]), rnd.randint(1, 12),
                     rnd.choice([None] + list(range(1, 9))),
                     rnd.choice([None, 10, 20, 20, 30, 40, 50, 50, 60])))
    return rows


def to_df(spark, rows):
    return spark.createDataFrame(rows, "player_id long, tournament_year string, chart_id long, "
                                       "d int, points long").select(
        *SCOPE, "chart_id", F.expr("date_add(DATE'2024-03-01', d)").alias("score_date"), "points")


@pytest.mark.parametrize("seed,k", [(1, 3), (2, 3), (3, 5), (4, 1), (5, 75)])
def test_progression_equals_brute_force(spark, seed, k):
    rows = random_scores(seed)
    got = progression(to_df(spark, rows), SCOPE, k).collect()
    want = brute_progression(rows, k)
    import datetime as dt
    assert len(got) == len(want)
    for r in got:
        d = (r["day"] - dt.date(2024, 3, 1)).days
        assert r["running_sp"] == want[(r["player_id"], r["tournament_year"], d)][0]


def test_progression_shares_python_calls_between_scopes(spark):
    """Many small player-seasons go through one call, also where a batch ends within one."""
    import datetime as dt
    rows = [(p, s, c, d, pts) for p in range(30) for _, s, c, d, pts in random_scores(p, 12)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        df = progression(to_df(spark, rows), SCOPE, 2)
        assert "FlatMapGroups" not in df._jdf.queryExecution().toString()
        got = df.collect()
    finally:
        spark.conf.set(size, before)
    want = brute_progression(rows, 2)
    number = lambda day: day and (day - dt.date(2024, 3, 1)).days
    found = {(r["player_id"], r["tournament_year"], number(r["day"])): (r["running_sp"], number(r["next_day"])) for r in got}
    assert len(got) == len(want)
    assert found == {(p, s, d): (sp, min((e for q, t, e in want if (q, t) == (p, s) and e > d), default=None))
                     for (p, s, d), (sp, _) in want.items()}


@pytest.mark.parametrize("seed,k", [(6, 3), (7, 2)])
def test_sp_gain_days_equals_brute_force(spark, seed, k):
    import datetime as dt
    rows = random_scores(seed, 150)
    got = sp_gain_days(to_df(spark, rows), SCOPE, k).collect()
    want = brute_progression(rows, k)
    for r in got:
        key = (r["player_id"], r["tournament_year"], (r["date_played"] - dt.date(2024, 3, 1)).days)
        days = sorted(d for (p, s, d) in want if (p, s) == key[:2])
        i = days.index(key[2])
        sp, members = want[key]
        prev_sp, prev_members = want[(*key[:2], days[i - 1])] if i else (0, set())
        assert r["gain"] == (sp or 0) - (prev_sp or 0)
        assert r["entered"] == len(members - prev_members)


def test_progression_never_decreases(spark):
    rows = [r for r in random_scores(9, 400) if r[4] is not None]
    got = progression(to_df(spark, rows), SCOPE, 4).orderBy(*SCOPE, "day").collect()
    last = {}
    for r in got:
        key = (r["player_id"], r["tournament_year"])
        assert r["running_sp"] >= last.get(key, 0)
        last[key] = r["running_sp"]


def test_song_points_ties_and_nulls(spark):
    rows = [(1, "2023", c, p) for c, p in [(1, 50), (2, 50), (3, 40), (4, None)]] + [
        (2, "2023", 1, None)]
    df = spark.createDataFrame(rows, "player_id long, tournament_year string, chart_id long, "
                                     "points long")
    got = {r["player_id"]: r["song_points"] for r in song_points(df, SCOPE, 2).collect()}
    assert got == {1: 100, 2: None}


def test_cutoff_keeps_undated_rows_only_without_cutoff(spark):
    seasons = spark.createDataFrame([("2023", "2023-06-19"), ("2024", None)],
                                    "tournament_year string, cutoff_date string").select(
        "tournament_year", F.col("cutoff_date").cast("date"))
    rows = [("2023", "2023-06-19"), ("2023", "2023-06-20"), ("2023", None), ("2024", None),
            ("2024", "2030-01-01"), ("2025", None)]
    df = spark.createDataFrame(rows, "tournament_year string, d string").select(
        "tournament_year", F.col("d").cast("date").alias("score_date"))
    got = sorted((r[0], str(r[1])) for r in apply_cutoff(df, seasons).collect())
    assert got == [("2023", "2023-06-19"), ("2024", "2030-01-01"), ("2024", "None"),
                   ("2025", "None")]


def test_session_count_counts_undated_once(spark):
    df = spark.createDataFrame([(1, "2024", "2024-03-01"), (1, "2024", "2024-03-01"),
                                (1, "2024", None), (1, "2024", None), (1, "2024", "2024-03-02")],
                               "player_id long, tournament_year string, score_date string")
    assert session_count(df).first()["session_count"] == 3


def test_rows_at_group_max_keeps_every_tie(spark):
    df = spark.createDataFrame([(1, 9.0), (1, 9.0), (1, 8.0), (2, None), (2, 1.0)],
                               "g long, ex double")
    got = sorted(tuple(r) for r in rows_at_group_max(df, ["g"], "ex").collect())
    assert got == [(1, 9.0), (1, 9.0), (2, 1.0)]


def test_duplicate_keys_and_current_catalog(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 2, 1)
    rows = [("2023", 1, 100, t1), ("2023", 1, 120, t2), ("2023", 1, 120, t2), ("2023", 2, 50, t1),
            ("2023", None, 1, t1), ("2023", None, 1, t1)]
    cat = spark.createDataFrame(rows, "tournament_year string, chart_id long, points long, "
                                      "published_at timestamp")
    dups = {(r[0], r[1]): r[2] for r in duplicate_keys(cat, ["tournament_year", "chart_id"]).collect()}
    assert dups == {("2023", 1): 3}
    cur = {r["chart_id"]: (r["points"], r["versions"]) for r in catalog_current(cat).collect()}
    assert cur[1] == (120, 3) and cur[2] == (50, 1)


def test_claims_take_latest_and_fail_without_data(spark):
    import datetime as dt
    claims = spark.createDataFrame([
        (1, 7, "2024", "max_ex", 99.0, dt.datetime(2024, 1, 1)),
        (2, 7, "2024", "max_ex", 98.5, dt.datetime(2024, 2, 1)),
        (3, 7, "2023", "max_ex", 90.0, dt.datetime(2024, 2, 1)),
    ], "claim_id long, player_id long, tournament_year string, metric string, "
       "claimed_value double, claimed_at timestamp")
    cur = current_claims(claims)
    assert {r["claim_id"]: r["revisions"] for r in cur.collect()} == {2: 2, 3: 1}
    actual = spark.createDataFrame([(7, "2024", 98.5)],
                                   "player_id long, tournament_year string, max_ex double")
    got = {r["tournament_year"]: r["passed"] for r in
           check_expectations(cur, actual, ["max_ex"]).collect()}
    assert got == {"2024": True, "2023": False}


def test_season_delta_growth(spark):
    metrics = spark.createDataFrame([(1, "2023", 100), (1, "2024", 150), (2, "2024", 10),
                                     (3, "2023", 0), (3, "2024", 5)],
                                    "player_id long, tournament_year string, sp long")
    people = metrics.select("player_id")
    got = {r["player_id"]: tuple(r[2:]) for r in
           season_delta(metrics, people, "2023", "2024", ["sp"]).collect()}
    assert got[1] == (100, 150, 50, 0.5)
    assert got[2] == (None, 10, None, None)
    assert got[3] == (0, 5, 5, None)
