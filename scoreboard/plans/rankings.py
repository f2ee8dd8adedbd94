"""Top lists and record holders, per player-season and across all players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.functions.columns import play_instant
from scoreboard.operators.metrics import top_k
from scoreboard.operators.ranking import rows_at_group_max
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.sql_inputs import parsed_instant, with_inputs

SCOPE = ["player_id", "tournament_year"]
# Chart details taken from the export's own chart entry.
ENTRY_DETAILS = {"level": "meter", "difficulty": "difficulty", "title": "title",
                 "max_points": "points"}
DETAIL_COLUMNS = ["chart_id", "level", "difficulty", "title", "max_points", "points", "ex",
                  "date_added"]


def highest_ex_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every counting submission tied at its player-season's highest EX."""
    scores = SeasonInputs(spark, base_dir).scores(ENTRY_DETAILS)
    return rows_at_group_max(scores, SCOPE, "ex").select(*SCOPE, *DETAIL_COLUMNS)


HIGHEST_EX_PLAYS_SQL = with_inputs() + """
SELECT player_id, tournament_year, chart_id, level, difficulty, title, max_points, points, ex,
       date_added FROM scores
QUALIFY ex = max(ex) OVER (PARTITION BY player_id, tournament_year)"""


def top_ex_per_level(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Best scores ranked in the top ``n`` by EX within each player, season
    and level; ties are kept, so a level may return more than ``n`` rows."""
    best = SeasonInputs(spark, base_dir).best(ENTRY_DETAILS)
    ranked = top_k(best, [*SCOPE, "level"], [F.col("ex").desc()], n, "rank", ties=True)
    return ranked.select(F.col("rank").cast("int"), *SCOPE, *DETAIL_COLUMNS)


TOP_EX_PER_LEVEL_SQL = with_inputs() + """
SELECT rank::INTEGER AS rank, player_id, tournament_year, chart_id, level, difficulty, title,
       max_points, points, ex, date_added FROM (
  SELECT *, rank() OVER (PARTITION BY player_id, tournament_year, level ORDER BY ex DESC) AS rank
  FROM best) WHERE rank <= 3"""

# Full tie-break after points and chart id, so repeated chart entries pick
# the same row on every run.
def play_order() -> list[F.Column]:
    return [F.col("points").desc_nulls_last(), F.col("chart_id").asc_nulls_last(),
            F.col("ex").desc_nulls_last(), F.col("date_added").asc_nulls_last(),
            F.col("fantastic_plus").desc_nulls_last(), F.col("clear_type").desc_nulls_last()]


def top_plays(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per player-season, the ``n`` best scores that earned the most points."""
    best = SeasonInputs(spark, base_dir).best(ENTRY_DETAILS)
    return top_k(best, SCOPE, play_order(), n).select(*SCOPE, *DETAIL_COLUMNS)


TOP_PLAYS_SQL = with_inputs() + """
SELECT player_id, tournament_year, chart_id, level, difficulty, title, max_points, points, ex,
       date_added FROM best
QUALIFY row_number() OVER (PARTITION BY player_id, tournament_year
   ORDER BY points DESC NULLS LAST, chart_id ASC NULLS LAST, ex DESC NULLS LAST,
            date_added ASC NULLS LAST, fantastic_plus DESC NULLS LAST,
            clear_type DESC NULLS LAST) <= 10"""

def global_order() -> list[F.Column]:
    return [F.col("points").desc_nulls_last(), F.col("ex").desc_nulls_last(),
            F.col("date_added").asc_nulls_last(), F.col("player_id").asc_nulls_last(),
            F.col("chart_id").asc_nulls_last()]


def top_plays_global(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` plays earning the most points in each season, all players
    and sources together.  Each map task keeps only its own top ``n`` per
    season before the shuffle (``WindowGroupLimit``)."""
    uni = SeasonInputs(spark, base_dir).unified().where(F.col("points").isNotNull())
    top = top_k(uni, ["tournament_year"], global_order(), n, "place")
    return top.select("tournament_year", F.col("place").cast("int"), "player_id", "chart_id",
                      "points", "ex", "date_added")


TOP_PLAYS_GLOBAL_SQL = with_inputs() + """
SELECT tournament_year, place::INTEGER AS place, player_id, chart_id, points, ex, date_added FROM (
  SELECT *, row_number() OVER (PARTITION BY tournament_year ORDER BY points DESC, ex DESC NULLS LAST,
                               date_added ASC NULLS LAST, player_id, chart_id) AS place
  FROM unified WHERE points IS NOT NULL) WHERE place <= 100"""


def level_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season and level, the highest EX any player reached and each
    holder with the number of charts on which they reached it."""
    i = SeasonInputs(spark, base_dir)
    levels = i.catalog.select("tournament_year", "chart_id", "level")
    scored = i.unified().where(F.col("ex").isNotNull()).join(levels, ["tournament_year", "chart_id"])
    holders = rows_at_group_max(scored, ["tournament_year", "level"], "ex")
    return (holders.groupBy("tournament_year", "level", "player_id")
            .agg(F.max("ex").alias("record_ex"), F.count_distinct("chart_id").alias("charts")))


LEVEL_RECORDS_SQL = with_inputs(
    """j AS (SELECT u.*, c.level FROM unified u JOIN catalog_cur c USING (tournament_year, chart_id)
             WHERE u.ex IS NOT NULL)""") + """
SELECT tournament_year, level, player_id, max(ex) AS record_ex, count(DISTINCT chart_id) AS charts
FROM j WHERE level IS NOT NULL
  AND ex = (SELECT max(ex) FROM j j2 WHERE j2.tournament_year = j.tournament_year AND j2.level = j.level)
GROUP BY ALL"""


def first_full_marks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season chart, the first player to reach 100.00 EX, when, and how
    many players reached it at all."""
    uni = SeasonInputs(spark, base_dir).unified()
    full = (uni.where(F.col("ex") == 100.0)
            .withColumn("achieved_at", play_instant("date_added"))
            .where(F.col("achieved_at").isNotNull()))
    first = F.min_by(F.struct("player_id", "achieved_at"), F.struct("achieved_at", "player_id"))
    out = full.groupBy("tournament_year", "chart_id").agg(
        first.alias("f"), F.count_distinct("player_id").alias("achievers"))
    return out.select("tournament_year", "chart_id", "f.player_id", "f.achieved_at", "achievers")


FIRST_FULL_MARKS_SQL = with_inputs(
    f"""f AS (SELECT *, {parsed_instant('date_added')} AS achieved_at FROM unified
              WHERE ex = 100.0)""") + """
SELECT tournament_year, chart_id, arg_min(player_id, (achieved_at, player_id)) AS player_id,
       min(achieved_at) AS achieved_at, count(DISTINCT player_id) AS achievers
FROM f WHERE achieved_at IS NOT NULL GROUP BY ALL"""


def chart_leaderboard(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per season chart, the players with the best EX on it, top ``n`` places
    with ties sharing a place (all sources).

    Places are read from a histogram of each chart's EX values.  EX has two
    decimals, so a chart has at most 10,001 of them, however many players
    share one; the players are then found by their EX.
    """
    uni = SeasonInputs(spark, base_dir).unified().where(F.col("ex").isNotNull())
    best = uni.groupBy("tournament_year", "chart_id", "player_id").agg(F.max("ex").alias("best_ex"))
    chart = ["tournament_year", "chart_id"]
    above = Window.partitionBy(*chart).orderBy(F.col("best_ex").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    places = (best.groupBy(*chart, "best_ex").agg(F.count(F.lit(1)).alias("_players"))
              .withColumn("place", F.lit(1) + F.coalesce(F.sum("_players").over(above), F.lit(0)))
              .where(F.col("place") <= n).drop("_players"))
    top = best.join(places, [*chart, "best_ex"])
    return top.select("tournament_year", "chart_id", F.col("place").cast("int"), "player_id",
                      "best_ex")


CHART_LEADERBOARD_SQL = with_inputs() + """
SELECT tournament_year, chart_id, place::INTEGER AS place, player_id, best_ex FROM (
  SELECT *, rank() OVER (PARTITION BY tournament_year, chart_id ORDER BY best_ex DESC) AS place
  FROM (SELECT tournament_year, chart_id, player_id, max(ex) AS best_ex FROM unified
        WHERE ex IS NOT NULL GROUP BY ALL)) WHERE place <= 10"""
