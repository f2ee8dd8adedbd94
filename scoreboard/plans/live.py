"""Streaming jobs of the running season, run over a folder of tables.

Each function brings the clean submissions table up to date from the live
log (``score_feed.parquet`` in ``base_dir``, one file or a folder of them), then runs its own job over
that table until everything available is processed.  State and tables live
in a new run folder under the shared checkpoint folder (or ``out_dir``);
running again with the same ``out_dir`` resumes from the checkpoints.
Returns the job's current output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreboard.plans.sql_inputs import parsed_instant, with_inputs
from scoreboard.session import run_folder
from scoreboard.sources.tables import read_table
from scoreboard.streaming import jobs

# A pattern, since a stream takes a single file only through one; it matches a folder of files as well.
FEED_FILE = "score_feed.parque[t]"


def stream_config(spark: SparkSession, base_dir: str, name: str,
                  out_dir: str | None = None, **options) -> jobs.StreamConfig:
    return jobs.StreamConfig(feed_dir=f"{base_dir}/{FEED_FILE}",
                             out_dir=out_dir or run_folder(spark, name), **options)


def ingest(spark: SparkSession, base_dir: str, cfg: jobs.StreamConfig) -> None:
    """Run the clean ingest of the log up to what is available now."""
    jobs.run_to_end(jobs.run_ingest_feed(spark, cfg, read_table(spark, base_dir, "chart_catalog")))


def ingest_feed_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, de-duplicated submissions appended to the season's scores table."""
    cfg = stream_config(spark, base_dir, "ingest_feed_stream", out_dir)
    ingest(spark, base_dir, cfg)
    return jobs.ingest_feed_table(spark, cfg)


INGEST_FEED_STREAM_SQL = with_inputs() + """
SELECT event_id, player_id, tournament_year, chart_id, date_added, score_date, received_at,
       clear_type, fantastic_plus, ex, points,
       EXISTS (SELECT 1 FROM chart_catalog c WHERE c.tournament_year = f.tournament_year
               AND c.chart_id = f.chart_id) AS known_chart
FROM feed1 f"""


def best_score_upsert_stream(spark: SparkSession, base_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Each player's best counting live submission per chart, kept up to date."""
    cfg = stream_config(spark, base_dir, "best_score_upsert_stream", out_dir)
    ingest(spark, base_dir, cfg)
    jobs.run_to_end(jobs.run_best_score_upsert(spark, cfg, read_table(spark, base_dir, "seasons")))
    return jobs.best_score_table(spark, cfg)


BEST_SCORE_UPSERT_STREAM_SQL = with_inputs() + """
SELECT player_id, tournament_year, chart_id, event_id, date_added, score_date, clear_type,
       fantastic_plus, ex, points FROM feed_scores WHERE points IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, tournament_year, chart_id
   ORDER BY points DESC, ex_raw DESC NULLS LAST, date_added ASC NULLS LAST, event_id) = 1"""


def live_song_points_leaderboard(spark: SparkSession, base_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Live song-points standings of the running season, every player ranked."""
    cfg = stream_config(spark, base_dir, "live_song_points_leaderboard", out_dir)
    ingest(spark, base_dir, cfg)
    jobs.run_to_end(jobs.run_live_leaderboard(spark, cfg, read_table(spark, base_dir, "seasons")))
    return jobs.standings_table(spark, cfg)


LIVE_SONG_POINTS_LEADERBOARD_SQL = with_inputs(
    """cb AS (SELECT player_id, tournament_year, chart_id, max(points) AS points FROM feed_scores
              WHERE points IS NOT NULL GROUP BY ALL)""",
    """sp AS (SELECT player_id, tournament_year, sum(points) FILTER (WHERE rn <= 75) AS song_points,
                     count(*) AS charts_played FROM (
              SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year
                                           ORDER BY points DESC, chart_id) AS rn FROM cb)
              GROUP BY ALL)""") + """
SELECT player_id, tournament_year, song_points::BIGINT AS song_points, charts_played,
       rank() OVER (PARTITION BY tournament_year ORDER BY song_points DESC NULLS LAST)::BIGINT AS position
FROM sp"""


def live_season_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Headline figures of the running season per player, from the live log."""
    cfg = stream_config(spark, base_dir, "live_season_report", out_dir)
    ingest(spark, base_dir, cfg)
    jobs.run_to_end(jobs.run_live_season_report(spark, cfg, read_table(spark, base_dir, "seasons")))
    return jobs.season_report_table(spark, cfg)


LIVE_SEASON_REPORT_SQL = with_inputs(
    """cb AS (SELECT player_id, tournament_year, chart_id, max(points) AS points FROM feed_scores
              GROUP BY ALL)""",
    """ch AS (SELECT player_id, tournament_year, sum(points) AS total_points,
                     sum(points) FILTER (WHERE rn <= 75) AS song_points FROM (
              SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year
                                           ORDER BY points DESC NULLS LAST, chart_id) AS rn FROM cb)
              GROUP BY ALL)""",
    """sm AS (SELECT player_id, tournament_year, max(ex) AS max_ex,
       count(DISTINCT score_date) + max(CASE WHEN score_date IS NULL THEN 1 ELSE 0 END) AS session_count,
       sum(fantastic_plus) AS fa_plus_steps, count(*) AS submission_count
       FROM feed_scores GROUP BY ALL)""") + """
SELECT player_id, tournament_year, max_ex, total_points::BIGINT AS total_points,
       song_points::BIGINT AS song_points, session_count::BIGINT AS session_count,
       fa_plus_steps::BIGINT AS fa_plus_steps, submission_count::BIGINT AS submission_count
FROM sm JOIN ch USING (player_id, tournament_year)"""


def player_day_activity_stream(spark: SparkSession, base_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Per player and play day: submissions, charts, best EX, first and last play."""
    cfg = stream_config(spark, base_dir, "player_day_activity_stream", out_dir)
    ingest(spark, base_dir, cfg)
    jobs.run_to_end(jobs.run_player_day_activity(spark, cfg))
    return jobs.player_day_table(spark, cfg)


PLAYER_DAY_ACTIVITY_STREAM_SQL = with_inputs() + """
SELECT player_id, tournament_year, score_date, count(*) AS submissions,
       count(DISTINCT chart_id) AS charts, max(ex) AS best_ex, min(date_added) AS first_play,
       max(date_added) AS last_play
FROM feed1 WHERE score_date IS NOT NULL GROUP BY ALL"""


def daily_active_players_stream(spark: SparkSession, base_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Distinct active players, submissions and venue share per play day."""
    cfg = stream_config(spark, base_dir, "daily_active_players_stream", out_dir)
    ingest(spark, base_dir, cfg)
    jobs.run_to_end(jobs.run_daily_active_players(spark, cfg, read_table(spark, base_dir, "players")))
    return jobs.daily_active_table(spark, cfg)


DAILY_ACTIVE_PLAYERS_STREAM_SQL = with_inputs() + """
SELECT f.tournament_year, f.score_date, count(DISTINCT f.player_id) AS players,
       count(*) AS submissions,
       count(*) FILTER (WHERE p.is_venue_account) / count(*) AS venue_share
FROM feed1 f LEFT JOIN players p USING (player_id)
WHERE f.score_date IS NOT NULL GROUP BY ALL"""


def hourly_chart_plays_stream(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Plays and distinct players per chart and clock hour of play time."""
    cfg = stream_config(spark, base_dir, "hourly_chart_plays_stream", out_dir)
    ingest(spark, base_dir, cfg)
    jobs.run_to_end(jobs.run_hourly_chart_plays(spark, cfg))
    return jobs.hourly_table(spark, cfg)


HOURLY_CHART_PLAYS_STREAM_SQL = with_inputs(
    f"""h AS (SELECT *, date_trunc('hour', {parsed_instant('date_added')}) AS window_start
              FROM feed1)""") + """
SELECT tournament_year, chart_id, window_start, count(*) AS plays,
       count(DISTINCT player_id) AS players
FROM h WHERE window_start IS NOT NULL GROUP BY ALL"""


def chart_record_history_stream(spark: SparkSession, base_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Every EX record on every chart of the running season, in order, with
    the record it broke."""
    cfg = stream_config(spark, base_dir, "chart_record_history_stream", out_dir)
    ingest(spark, base_dir, cfg)
    jobs.run_to_end(jobs.run_chart_record_history(spark, cfg, read_table(spark, base_dir, "seasons")))
    return jobs.record_history_table(spark, cfg)


CHART_RECORD_HISTORY_STREAM_SQL = with_inputs(
    """r AS (SELECT * FROM feed_scores WHERE ex IS NOT NULL
             QUALIFY ex > coalesce(max(ex) OVER (PARTITION BY tournament_year, chart_id
               ORDER BY received_at, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1e9))""") + """
SELECT tournament_year, chart_id, row_number() OVER w AS record_no, event_id, player_id, received_at, ex,
       lag(player_id) OVER w AS previous_player_id, lag(ex) OVER w AS previous_ex
FROM r WINDOW w AS (PARTITION BY tournament_year, chart_id ORDER BY received_at, event_id)"""


def quiet_players_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Players who stopped playing for more than two weeks of the running season, and when they came back."""
    cfg = stream_config(spark, base_dir, "quiet_players_stream", out_dir)
    ingest(spark, base_dir, cfg)
    jobs.run_to_end(jobs.run_quiet_players(spark, cfg))
    return jobs.quiet_players_table(spark, cfg)


QUIET_PLAYERS_STREAM_SQL = with_inputs(
    """d AS (SELECT DISTINCT player_id, tournament_year, score_date FROM feed1 WHERE score_date IS NOT NULL)""",
    """g AS (SELECT player_id, tournament_year, score_date AS last_played,
               lead(score_date) OVER (PARTITION BY player_id, tournament_year ORDER BY score_date) AS returned_on,
               max(score_date) OVER (PARTITION BY tournament_year) AS latest FROM d)""") + """
SELECT player_id, tournament_year, last_played, returned_on,
       (coalesce(returned_on, latest) - last_played)::BIGINT AS quiet_days
FROM g WHERE coalesce(returned_on, latest) - last_played > 14"""
