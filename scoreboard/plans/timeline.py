"""Song points through time: as-of snapshots, progressions per play date,
daily standings, gains and streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.operators import progression as prog
from scoreboard.operators.metrics import points_order, top_k
from scoreboard.operators.ranking import position_in_many
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.sql_inputs import with_inputs
from scoreboard.plans.storage import write_snapshot
from scoreboard.session import checkpoint_root
from scoreboard.sources.exports import export_charts

SCOPE = ["player_id", "tournament_year"]
AS_OF = "2024-04-18"


def best_points_as_of(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per player, season and chart: the most points up to ``as_of``."""
    scores = SeasonInputs(spark, base_dir).scores()
    return prog.best_points_as_of(scores, as_of).select(*SCOPE, "chart_id", "points")


_AS_OF_BEST = f"""ab AS (SELECT player_id, tournament_year, chart_id, max(points) AS points
   FROM scores WHERE score_date <= DATE '{AS_OF}' GROUP BY ALL)"""
BEST_POINTS_AS_OF_SQL = with_inputs(_AS_OF_BEST) + "SELECT * FROM ab"


def song_points_as_of(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                      k: int = 75) -> DataFrame:
    """Song points on ``as_of`` from per-chart maxima of submissions."""
    scores = SeasonInputs(spark, base_dir).scores()
    return prog.song_points_as_of(scores, as_of, k=k).select("song_points", *SCOPE)


SONG_POINTS_AS_OF_SQL = with_inputs(_AS_OF_BEST) + """
SELECT sum(points)::BIGINT AS song_points, player_id, tournament_year FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year
                               ORDER BY points DESC NULLS LAST, chart_id) AS rn FROM ab)
WHERE rn <= 75 GROUP BY ALL"""


def song_points_breakdown(spark: SparkSession, base_dir: str, as_of: str = AS_OF,
                          k: int = 75) -> DataFrame:
    """The ``k`` charts that make up song points on ``as_of``, with titles
    from the same export's chart entry (the first entry if repeated)."""
    i = SeasonInputs(spark, base_dir)
    best = prog.best_points_as_of(i.scores(), as_of)
    top = top_k(best, SCOPE, points_order(), k).drop("_rn")
    titles = (export_charts(i.tables.score_exports, {"chart_id": "id", "title": "title"},
                            with_position=True)
              .groupBy(*SCOPE, "chart_id").agg(F.min_by("title", "entry_pos").alias("title")))
    return top.join(titles, [*SCOPE, "chart_id"], "left").select(
        *SCOPE, "chart_id", "points", "title")


SONG_POINTS_BREAKDOWN_SQL = with_inputs(_AS_OF_BEST) + """
SELECT a.player_id, a.tournament_year, a.chart_id, a.points, t.title FROM (
  SELECT * FROM ab QUALIFY row_number() OVER (PARTITION BY player_id, tournament_year
                                              ORDER BY points DESC NULLS LAST, chart_id) <= 75) a
LEFT JOIN (SELECT player_id, tournament_year, e.id AS chart_id, arg_min(e.title, entry_pos) AS title
           FROM entries GROUP BY ALL) t USING (player_id, tournament_year, chart_id)"""


def play_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct play dates per player-season in ascending order (undated
    scores give one NULL date)."""
    dates = prog.play_dates(SeasonInputs(spark, base_dir).scores())
    return dates.orderBy(*SCOPE, F.col("score_date").asc_nulls_last())


PLAY_DATES_SQL = with_inputs() + """
SELECT DISTINCT player_id, tournament_year, score_date FROM scores"""


def song_points_progression_frame(spark: SparkSession, base_dir: str, k: int = 75) -> DataFrame:
    return prog.song_points_progression(SeasonInputs(spark, base_dir).scores(), k=k)


def song_points_progression(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            k: int = 75) -> DataFrame:
    """Song points after each play date of each player-season (a per-chart
    running best, top ``k`` summed), written as the progression table."""
    return write_snapshot(spark, song_points_progression_frame(spark, base_dir, k),
                          "song_points_progression", out_dir, partition_by=["tournament_year"])


def _progression_sql(source: str) -> str:
    return with_inputs(
        f"""spine AS (SELECT DISTINCT player_id, tournament_year, score_date AS d FROM {source}
                      WHERE score_date IS NOT NULL)""",
        f"""cb AS (SELECT sp.player_id, sp.tournament_year, sp.d, s.chart_id, max(s.points) AS pts
                   FROM spine sp JOIN {source} s ON s.player_id = sp.player_id
                    AND s.tournament_year = sp.tournament_year AND s.score_date <= sp.d
                   GROUP BY ALL)""",
        """r AS (SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year, d
                                            ORDER BY pts DESC NULLS LAST, chart_id) AS rn FROM cb)""",
        """pr AS (SELECT player_id, tournament_year, d AS date_played,
                         sum(pts) FILTER (WHERE rn <= 75)::BIGINT AS running_sp FROM r GROUP BY ALL)""")


SONG_POINTS_PROGRESSION_SQL = _progression_sql("scores") + "SELECT * FROM pr"


def progression_overlay(spark: SparkSession, base_dir: str, k: int = 75) -> DataFrame:
    """Every season's progression on a common axis: days since the first
    play date and the fraction of the span between first and last."""
    return prog.progression_overlay(song_points_progression_frame(spark, base_dir, k))


PROGRESSION_OVERLAY_SQL = _progression_sql("scores") + """
SELECT *, (date_played - min(date_played) OVER w)::INTEGER AS day_offset,
       CASE WHEN max(date_played) OVER w > min(date_played) OVER w
            THEN (date_played - min(date_played) OVER w)
                 / (max(date_played) OVER w - min(date_played) OVER w) END AS season_fraction
FROM pr WINDOW w AS (PARTITION BY player_id, tournament_year)"""


def sp_gain_days(spark: SparkSession, base_dir: str, k: int = 75) -> DataFrame:
    """Per play date: the rise in song points and the charts entering the top ``k``."""
    return prog.sp_gain_days(SeasonInputs(spark, base_dir).scores(), k=k)


SP_GAIN_DAYS_SQL = _progression_sql("scores") + """,
top AS (SELECT player_id, tournament_year, d, chart_id FROM r WHERE rn <= 75),
days AS (SELECT player_id, tournament_year, date_played AS d, coalesce(running_sp, 0) AS sp,
                lag(date_played) OVER (PARTITION BY player_id, tournament_year ORDER BY date_played) AS prev_d,
                lag(coalesce(running_sp, 0)) OVER (PARTITION BY player_id, tournament_year
                                                   ORDER BY date_played) AS prev_sp
         FROM pr)
SELECT days.player_id, days.tournament_year, days.d AS date_played,
       (sp - coalesce(prev_sp, 0))::BIGINT AS gain,
       (SELECT count(*) FROM top t WHERE t.player_id = days.player_id
          AND t.tournament_year = days.tournament_year AND t.d = days.d
          AND NOT EXISTS (SELECT 1 FROM top p WHERE p.player_id = t.player_id
                          AND p.tournament_year = t.tournament_year AND p.d = days.prev_d
                          AND p.chart_id = t.chart_id))::BIGINT AS entered
FROM days"""


def live_song_points_progression(spark: SparkSession, base_dir: str, k: int = 75) -> DataFrame:
    """Song points after each play date of the running season, from the
    live log (late arrivals count on their play date)."""
    return prog.song_points_progression(SeasonInputs(spark, base_dir).feed(), k=k)


LIVE_SONG_POINTS_PROGRESSION_SQL = _progression_sql("feed_scores") + "SELECT * FROM pr"


def daily_leaderboard_frame(spark: SparkSession, base_dir: str, k: int = 75) -> DataFrame:
    """Song points per player on every calendar day of the season, ranked.

    Song points only change on a player's play days, so the top-``k`` work
    runs on play days alone; each value is then carried forward over the
    calendar days up to the player's next play day (or the season's last
    day) - a bounded ``sequence`` per row, no per-day recomputation.
    """
    # The play days are read three times (last day, block counts, ranking), so
    # they are stored once in the shared checkpoint folder.  They are far fewer
    # than the calendar days made from them.
    checkpoint_root(spark)
    plays = prog.progression(SeasonInputs(spark, base_dir).unified(), SCOPE, k).drop("entered").checkpoint()
    # A season's last day: one row per season, bounded by the number of seasons.
    span = plays.groupBy("tournament_year").agg(F.max("day").alias("_last"))
    until = F.coalesce(F.date_sub("next_day", 1), F.col("_last"))
    filled = (plays.join(F.broadcast(span), "tournament_year")
              .select(*SCOPE, "running_sp", F.explode(F.sequence("day", until)).alias("day")))
    ranked = position_in_many(filled, ["tournament_year", "day"], "running_sp")
    return ranked.select("tournament_year", "day", "player_id", "running_sp", "position")


def daily_leaderboard_history(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              k: int = 75) -> DataFrame:
    """Each player's song points and leaderboard position on every calendar
    day of each season, written partitioned by season."""
    return write_snapshot(spark, daily_leaderboard_frame(spark, base_dir, k),
                          "daily_leaderboard_history", out_dir, partition_by=["tournament_year"])


DAILY_LEADERBOARD_HISTORY_SQL = with_inputs(
    """span AS (SELECT tournament_year, max(score_date) AS last_d FROM unified
                WHERE score_date IS NOT NULL GROUP BY ALL)""",
    """pf AS (SELECT player_id, tournament_year, min(score_date) AS first_d FROM unified
              WHERE score_date IS NOT NULL GROUP BY ALL)""",
    """spine AS (SELECT pf.player_id, pf.tournament_year, CAST(g.d AS DATE) AS d
                 FROM pf JOIN span USING (tournament_year),
                 LATERAL generate_series(pf.first_d::TIMESTAMP, span.last_d::TIMESTAMP,
                                         INTERVAL 1 DAY) AS g(d))""",
    """cb AS (SELECT sp.player_id, sp.tournament_year, sp.d, s.chart_id, max(s.points) AS pts
              FROM spine sp JOIN unified s ON s.player_id = sp.player_id
               AND s.tournament_year = sp.tournament_year AND s.score_date <= sp.d
              GROUP BY ALL)""",
    """r AS (SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year, d
                                         ORDER BY pts DESC NULLS LAST, chart_id) AS rn FROM cb)""",
    """pr AS (SELECT player_id, tournament_year, d,
                     sum(pts) FILTER (WHERE rn <= 75)::BIGINT AS running_sp FROM r GROUP BY ALL)""") + """
SELECT tournament_year, d AS day, player_id, running_sp,
       rank() OVER (PARTITION BY tournament_year, d ORDER BY running_sp DESC NULLS LAST)::BIGINT AS position
FROM pr"""


def session_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest run of consecutive play days per player-season.

    Gaps and islands: a day minus its rank among the player-season's play
    days is constant along a run.  The window holds one player-season's
    distinct play days, bounded by the season's length.
    """
    uni = SeasonInputs(spark, base_dir).unified()
    days = uni.where(F.col("score_date").isNotNull()).select(
        *SCOPE, F.col("score_date").alias("day")).distinct()
    w = Window.partitionBy(*SCOPE).orderBy("day")
    runs = (days.withColumn("_grp", F.date_sub("day", F.row_number().over(w).cast("int")))
            .groupBy(*SCOPE, "_grp").agg(F.count(F.lit(1)).alias("len"), F.min("day").alias("start")))
    best = runs.groupBy(*SCOPE).agg(
        F.sum("len").alias("play_days"),
        F.min_by(F.struct("len", "start"), F.struct(-F.col("len"), F.col("start"))).alias("b"))
    return best.select(*SCOPE, F.col("play_days").cast("long"),
                       F.col("b.len").cast("long").alias("longest_streak"),
                       F.col("b.start").alias("streak_start"))


SESSION_STREAKS_SQL = with_inputs(
    """d AS (SELECT DISTINCT player_id, tournament_year, score_date AS day FROM unified
             WHERE score_date IS NOT NULL)""",
    """g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY player_id, tournament_year
                                                    ORDER BY day) AS INTEGER) AS grp FROM d)""",
    """runs AS (SELECT player_id, tournament_year, grp, count(*) AS len, min(day) AS start
                FROM g GROUP BY ALL)""") + """
SELECT player_id, tournament_year, sum(len)::BIGINT AS play_days,
       max(len)::BIGINT AS longest_streak, arg_min(start, (-len, start)) AS streak_start
FROM runs GROUP BY ALL"""
