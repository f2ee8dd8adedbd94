"""Jobs without a SQL statement, checked against brute force or by their
laws; written tables and re-runs."""

import math
import os
import unicodedata

import pytest

from scoreboard.plans import community, flatten, levels, quality
from scoreboard.plans.sql_inputs import with_inputs
from scoreboard.plans.storage import read_latest_runs
from tests.oracle import duck


@pytest.fixture(scope="module")
def sf(test_data):
    return os.path.join(test_data, "sf0.01")


@pytest.fixture(scope="module")
def odd(test_data):
    return os.path.join(test_data, "odd")


def fold(s):
    return None if s is None else unicodedata.normalize("NFC", s).strip().casefold()


def test_quantiles_within_rank_tolerance(spark, sf):
    got = {(r["tournament_year"], r["level"]): r for r in
           levels.approx_ex_quantiles_per_level(spark, sf).collect()}
    rows = duck(sf).execute(with_inputs() + "SELECT tournament_year, level, ex FROM best").fetchall()
    groups = {}
    for y, lvl, ex in rows:
        if ex is not None:
            groups.setdefault((y, lvl), []).append(ex)
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[key][col]
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            # The value at 1-based rank r covers the quantiles [(r-1)/n, r/n].
            assert first - 1 - 0.01 * n <= q * n + 1e-9 <= last + 0.01 * n + 2e-9, (key, q)


def test_distinct_players_estimate(spark, sf):
    got = {(r[0], r[1]): r[2] for r in community.approx_distinct_players_per_chart(spark, sf).collect()}
    exact = dict(((y, c), n) for y, c, n in duck(sf).execute(with_inputs() + """
        SELECT tournament_year, chart_id, count(DISTINCT player_id) FROM unified GROUP BY ALL""").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_handle_collisions_brute_force(spark, odd):
    players = duck(odd).execute("SELECT player_id, handle FROM players").fetchall()
    groups = {}
    for pid, handle in players:
        groups.setdefault(fold(handle), set()).add(pid)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2 and k is not None}
    got = {r["handle_key"]: list(r["player_ids"]) for r in
           quality.handle_collisions(spark, odd).collect()}
    assert got == want
    assert all(r["accounts"] == len(r["player_ids"]) for r in
               quality.handle_collisions(spark, odd).collect())


def test_song_id_mapping_brute_force(spark, odd):
    rows = duck(odd).execute(with_inputs() + """
        SELECT tournament_year, chart_id, title, artist, difficulty FROM catalog_cur""").fetchall()
    keyed = [(y, c, None if None in (t, a, d) else "\t".join([fold(t), fold(a), fold(d)]))
             for y, c, t, a, d in rows]
    seasons = {}
    for y, _, k in keyed:
        if k is not None:
            seasons.setdefault(k, set()).add(y)
    want = {(y, c): (k, len(seasons[k])) for y, c, k in keyed
            if k is not None and len(seasons[k]) >= 2}
    got = {(r["tournament_year"], r["chart_id"]): (r["song_key"], r["seasons_present"])
           for r in community.song_id_mapping(spark, odd).collect()}
    assert got == want


def test_song_progress_brute_force(spark, odd):
    rows = duck(odd).execute(with_inputs() + """
        SELECT player_id, tournament_year, title, artist, difficulty, ex FROM scores
        WHERE tournament_year IN ('2023', '2024')""").fetchall()
    best = {}
    for p, y, t, a, d, ex in rows:
        if None in (t, a, d):
            continue
        key = (p, "\t".join([fold(t), fold(a), fold(d)]))
        cur = best.setdefault(key, {}).get(y, "none")
        if cur == "none" or cur is None or (ex is not None and ex > cur):
            best[key][y] = ex if cur == "none" or ex is not None else cur
    want = {k: (v["2023"], v["2024"]) for k, v in best.items() if "2023" in v and "2024" in v}
    got = {(r["player_id"], r["song_key"]): (r["ex_2023"], r["ex_2024"], r["ex_diff"]) for r in
           community.song_progress_across_seasons(spark, odd).collect()}
    assert set(got) == set(want)
    for k, (a, b, diff) in got.items():
        assert (a, b) == want[k]
        assert diff is None if None in (a, b) else math.isclose(diff, b - a)


def test_ingest_rerun_replaces_instead_of_appending(spark, sf, tmp_path):
    out = str(tmp_path / "ingest")
    first = sorted(tuple(r) for r in flatten.ingest_exports(spark, sf, out).collect())
    second = sorted(tuple(r) for r in flatten.ingest_exports(spark, sf, out).collect())
    assert first == second
    stored = read_latest_runs(spark, out, "scores",
                              flatten.SeasonInputs(spark, sf).scores().select(
                                  *flatten.SCORE_COLUMNS).schema)
    assert stored.count() == sum(r[5] for r in first)
    assert {p.name for p in (tmp_path / "ingest" / "scores").iterdir() if p.is_dir()} == {
        "tournament_year=2023", "tournament_year=2024"}


def test_base_table_is_written_by_season(spark, sf, tmp_path):
    from scoreboard.plans import base
    out = str(tmp_path / "bt")
    df = base.base_table(spark, sf, out)
    assert df.columns[0] == "player_id" and df.columns[-1] == "tournament_year"
    assert {p.name for p in (tmp_path / "bt").iterdir() if p.is_dir()} == {
        "tournament_year=2023", "tournament_year=2024", "_finished"}
    assert df.count() > 0


def test_ordered_results(spark, sf):
    from scoreboard.plans import base, timeline
    dates = [tuple(r) for r in timeline.play_dates(spark, sf).collect()]
    assert dates == sorted(dates, key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))


def test_closing_a_season_again_replaces_its_entries(spark, odd, tmp_path):
    out = str(tmp_path / "closed")
    first = flatten.close_live_season(spark, odd, out).count()
    assert first and flatten.close_live_season(spark, odd, out).count() == first


def test_redeliveries_are_counted_without_joining_events(spark, tmp_path):
    # Deliveries made up for this test: copies, retries on the same and a later day, missing keys.
    rows = [(1, "2025-01-01 10:00:00"), (1, "2025-01-01 10:00:00"), (1, "2025-01-01 11:00:00"), (1, "2025-01-02 09:00:00"),
            (2, "2025-01-02 08:00:00"), (3, None), (3, "2025-01-02 07:00:00"), (None, "2025-01-02 07:00:00")]
    feed = spark.createDataFrame(rows, "event_id long, received_at string")
    feed.selectExpr("event_id", "cast(received_at as timestamp) as received_at").write.parquet(f"{tmp_path}/score_feed.parquet")
    report = quality.feed_redelivery_report(spark, str(tmp_path))
    found = {str(r["arrival_day"]): (r["rows"], r["events"], r["exact_repeats"], r["retries"]) for r in report.collect()}
    assert found == {"2025-01-01": (3, 1, 1, 1), "2025-01-02": (3, 2, 0, 1), "None": (1, 0, 0, 0)}
    assert "Join [event_id" not in report._jdf.queryExecution().executedPlan().toString()
