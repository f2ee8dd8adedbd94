"""Streaming jobs: a stop and restart in the middle of the log loses and
repeats nothing, and the final tables equal the batch definitions."""

import datetime as dt
import os
import shutil

import pytest

from scoreboard.plans import live
from scoreboard.sources.schemas import SCORE_FEED
from scoreboard.sources.tables import read_table
from scoreboard.streaming import changelog, jobs
from tests.oracle import compare, duck


@pytest.fixture(scope="module")
def staged(spark, test_data, tmp_path_factory):
    """The sf0.01 log cut into four files in arrival order."""
    sf = os.path.join(test_data, "sf0.01")
    root = tmp_path_factory.mktemp("feed")
    staging = root / "staging"
    (read_table(spark, sf, "score_feed").repartitionByRange(4, "received_at")
     .sortWithinPartitions("received_at").write.parquet(str(staging)))
    parts = sorted(p for p in staging.iterdir() if p.name.startswith("part-"))
    assert len(parts) == 4
    return sf, root, parts


def oracle(sf, staging_dir):
    con = duck(sf)
    con.execute("DROP VIEW score_feed")
    con.execute(f"CREATE VIEW score_feed AS SELECT * FROM read_parquet('{staging_dir}/part-*.parquet')")
    return con


def test_restart_resumes_without_loss_or_repeats(spark, staged):
    sf, root, parts = staged
    feed = root / "live"
    feed.mkdir()
    cfg = jobs.StreamConfig(feed_dir=str(feed), out_dir=str(root / "out"), max_files_per_trigger=2)
    catalog = read_table(spark, sf, "chart_catalog")
    seasons = read_table(spark, sf, "seasons")
    players = read_table(spark, sf, "players")

    def run_all():
        jobs.run_to_end(jobs.run_ingest_feed(spark, cfg, catalog))
        jobs.run_to_end(jobs.run_live_leaderboard(spark, cfg, seasons))
        jobs.run_to_end(jobs.run_daily_active_players(spark, cfg, players))
        jobs.run_to_end(jobs.run_best_score_upsert(spark, cfg, seasons))
        jobs.run_to_end(jobs.run_quiet_players(spark, cfg))

    for p in parts[:2]:
        shutil.copy(p, feed / p.name)
    run_all()
    mid = jobs.ingest_feed_table(spark, cfg).count()
    for p in parts[2:]:
        shutil.copy(p, feed / p.name)
    run_all()
    con = oracle(sf, str(root / "staging"))
    assert mid < jobs.ingest_feed_table(spark, cfg).count()
    checks = [
        (jobs.ingest_feed_table(spark, cfg), live.INGEST_FEED_STREAM_SQL),
        (jobs.standings_table(spark, cfg), live.LIVE_SONG_POINTS_LEADERBOARD_SQL),
        (jobs.daily_active_table(spark, cfg), live.DAILY_ACTIVE_PLAYERS_STREAM_SQL),
        (jobs.best_score_table(spark, cfg), live.BEST_SCORE_UPSERT_STREAM_SQL),
        (jobs.quiet_players_table(spark, cfg), live.QUIET_PLAYERS_STREAM_SQL),
    ]
    for df, sql in checks:
        problems = compare(df, con, sql)
        assert not problems, "\n".join(problems)


def test_rerun_on_same_input_changes_nothing(spark, staged):
    sf, root, parts = staged
    out = str(root / "again")
    first = sorted(tuple(r) for r in live.live_season_report(spark, sf, out).collect())
    second = sorted(tuple(r) for r in live.live_season_report(spark, sf, out).collect())
    assert first == second and first


def test_log_as_a_folder_of_files(spark, staged):
    sf, root, parts = staged
    base = root / "folder"
    (base / "score_feed.parquet").mkdir(parents=True)
    for p in parts:
        shutil.copy(p, base / "score_feed.parquet" / p.name)
    shutil.copy(f"{sf}/chart_catalog.parquet", base)
    whole = sorted(tuple(r) for r in live.ingest_feed_stream(spark, sf).select("event_id", "received_at").collect())
    found = live.ingest_feed_stream(spark, str(base)).select("event_id", "received_at")
    assert sorted(tuple(r) for r in found.collect()) == whole


def test_each_event_is_stored_once(spark, tmp_path):
    """Made-up deliveries over three micro-batches: a retry, an exact repeat,
    and a first delivery that turns up after the retry."""
    def at(minute):
        return dt.datetime(2025, 5, 1, 12, minute)

    def delivery(event, minute, chart=5, date="2025-05-01T11:00:00.000Z"):
        return (event, at(minute), 1, "2025", chart, date, 1, 10, 9000, 100, "client", None)

    batches = [[delivery(1, 1), delivery(1, 3), delivery(2, 9), delivery(3, 1, date="junk")],
               [delivery(1, 5), delivery(1, 1), delivery(2, 4), delivery(3, 2, date="junk")],
               [delivery(2, 4), delivery(2, 6), delivery(4, 7, chart=99)]]
    catalog = spark.createDataFrame([("2025", 5)], "tournament_year string, chart_id long")
    cfg = jobs.StreamConfig(feed_dir=str(tmp_path / "feed"), out_dir=str(tmp_path / "out"))
    for rows in batches:
        spark.createDataFrame(rows, SCORE_FEED).coalesce(1).write.mode("append").parquet(cfg.feed_dir)
        jobs.run_to_end(jobs.run_ingest_feed(spark, cfg, catalog))

    def ids(name):
        return sorted(r["event_id"] for r in spark.read.parquet(cfg.path(name)).collect())

    assert ids("scores") == [1, 2, 3, 4]
    assert ids("quarantine") == [3, 4]
    found = {r["event_id"]: r["received_at"] for r in jobs.ingest_feed_table(spark, cfg).collect()}
    assert found == {1: at(1), 2: at(4), 3: at(1), 4: at(7)}


def test_replayed_batch_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(5).withColumnRenamed("id", "event_id")
    changelog.create_table(spark, path, df.schema)
    changelog.append_once(spark, df.where("event_id < 3"), path, 7, "event_id")
    changelog.append_once(spark, df, path, 7, "event_id")
    assert sorted(r["event_id"] for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4]


def test_rows_read_do_not_grow_with_the_number_of_batches(spark, tmp_path):
    path, keys = str(tmp_path / "t"), 4
    for batch in range(24):
        changed = spark.createDataFrame([(batch % keys, batch)], "k long, v long")
        changelog.merge_batch(spark, changed, path, batch, ["k"])
        newest = spark.read.parquet(path).where(f"span = {batch // changelog.SPAN_BATCHES}")
        assert newest.count() <= keys + changelog.SPAN_BATCHES
    table = changelog.read_current(spark, path, changed.schema, ["k"])
    assert sorted(tuple(r) for r in table.collect()) == [(0, 20), (1, 21), (2, 22), (3, 23)]


def test_record_history_over_batches_in_any_order(spark, test_data, tmp_path):
    """Made-up submissions on one chart: the middle of the history arrives last,
    and with it an earlier delivery of an event that is already stored."""
    def delivery(event, minute, ex):
        received = dt.datetime(2025, 5, 1, 12, minute)
        return (event, received, 10 + event, "2025", 5, "2025-05-01T11:00:00.000Z", 1, 10, ex, 100, "client", None)

    batches = [[delivery(1, 1, 9000), delivery(2, 30, 9500), delivery(3, 40, 9700)],
               [delivery(4, 20, 9600), delivery(5, 50, 9700), delivery(6, 51, None)],
               [delivery(3, 10, 9700)]]
    expected = [[(1, 1, 90.0, None), (2, 2, 95.0, 11), (3, 3, 97.0, 12)],
                [(1, 1, 90.0, None), (2, 4, 96.0, 11), (3, 3, 97.0, 14)],
                [(1, 1, 90.0, None), (2, 3, 97.0, 11)]]
    catalog = spark.createDataFrame([("2025", 5)], "tournament_year string, chart_id long")
    seasons = read_table(spark, os.path.join(test_data, "sf0.001"), "seasons")
    cfg = jobs.StreamConfig(feed_dir=str(tmp_path / "feed"), out_dir=str(tmp_path / "out"))
    for rows, records in zip(batches, expected):
        spark.createDataFrame(rows, SCORE_FEED).coalesce(1).write.mode("append").parquet(cfg.feed_dir)
        jobs.run_to_end(jobs.run_ingest_feed(spark, cfg, catalog))
        jobs.run_to_end(jobs.run_chart_record_history(spark, cfg, seasons))
        found = jobs.record_history_table(spark, cfg).select("record_no", "event_id", "ex", "previous_player_id")
        assert sorted(tuple(r) for r in found.collect()) == records


def test_notices_of_quiet_players(spark, tmp_path):
    """Made-up play days: player 1 falls silent, comes back, and late submissions then split the first
    spell and undo the second; player 2 only keeps the season's clock going."""
    def play(event, player, day):
        return (event, dt.datetime(2025, 9, 1), player, "2025", 5, f"2025-{day}T11:00:00.000Z", 1, 10, 9000, 100, "client", None)

    def day(month, number):
        return dt.date(2025, month, number)

    batches = [[play(1, 1, "03-01"), play(2, 2, "03-15")],
               [play(3, 2, "03-16")],
               [play(4, 1, "04-20"), play(5, 2, "04-01"), play(6, 2, "04-15"), play(7, 2, "04-29"), play(8, 2, "05-13")],
               [play(9, 1, "03-20"), play(10, 1, "05-01")]]
    notices = [set(), {(day(3, 1), None, "quiet")},
               {(day(3, 1), day(4, 20), "returned"), (day(4, 20), None, "quiet")},
               {(day(3, 1), day(3, 20), "returned"), (day(3, 20), day(4, 20), "returned"), (day(4, 20), None, "withdrawn")}]
    catalog = spark.createDataFrame([("2025", 5)], "tournament_year string, chart_id long")
    cfg = jobs.StreamConfig(feed_dir=str(tmp_path / "feed"), out_dir=str(tmp_path / "out"))
    for number, (rows, expected) in enumerate(zip(batches, notices)):
        spark.createDataFrame(rows, SCORE_FEED).coalesce(1).write.mode("append").parquet(cfg.feed_dir)
        jobs.run_to_end(jobs.run_ingest_feed(spark, cfg, catalog))
        jobs.run_to_end(jobs.run_quiet_players(spark, cfg))
        given = spark.read.schema(changelog.with_batch(jobs.NOTICE_SCHEMA)).parquet(cfg.path("quiet_notices")).where(f"batch_id = {number} AND player_id = 1")
        assert {(r["last_played"], r["returned_on"], r["status"]) for r in given.collect()} == expected
    found = jobs.quiet_players_table(spark, cfg).where("player_id = 1").collect()
    assert {(r["last_played"], r["quiet_days"]) for r in found} == {(day(3, 1), 19), (day(3, 20), 31)}
