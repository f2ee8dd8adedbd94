"""Season headline figures per player, rankings of players, and checks of
players' own claims against the computed figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.operators import metrics as m
from scoreboard.operators.checks import check_expectations as compare_claims
from scoreboard.operators.checks import current_claims as pick_claims
from scoreboard.operators.ranking import strict_position
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.sql_inputs import with_inputs
from scoreboard.plans.storage import write_snapshot
from scoreboard.session import checkpoint_root

SCOPE = ["player_id", "tournament_year"]


def max_ex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest EX over the counting submissions of each player-season."""
    return SeasonInputs(spark, base_dir).figures(m.max_ex, "scores").select(*SCOPE, "max_ex")


MAX_EX_SQL = with_inputs() + """
SELECT player_id, tournament_year, max(ex) AS max_ex FROM scores GROUP BY ALL"""


def total_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total points (TP): sum of best-score points per player-season."""
    return SeasonInputs(spark, base_dir).figures(m.total_points, "best").select(*SCOPE, "total_points")


TOTAL_POINTS_SQL = with_inputs() + """
SELECT player_id, tournament_year, sum(points)::BIGINT AS total_points FROM best GROUP BY ALL"""


def song_points(spark: SparkSession, base_dir: str, k: int = 75) -> DataFrame:
    """Song points (SP): sum of the k highest best-score points."""
    return SeasonInputs(spark, base_dir).figures(m.song_points, "best", k=k).select(
        "song_points", *SCOPE)


SONG_POINTS_SQL = with_inputs() + """
SELECT sum(points)::BIGINT AS song_points, player_id, tournament_year FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year
                               ORDER BY points DESC NULLS LAST, chart_id) AS rn
  FROM best) WHERE rn <= 75 GROUP BY ALL"""


def session_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play days per player-season; undated scores count as one more."""
    return SeasonInputs(spark, base_dir).figures(m.session_count, "scores").select(
        "session_count", *SCOPE)


SESSION_COUNT_SQL = with_inputs() + """
SELECT (count(DISTINCT score_date) + max(CASE WHEN score_date IS NULL THEN 1 ELSE 0 END))::BIGINT
       AS session_count, player_id, tournament_year FROM scores GROUP BY ALL"""


def fa_plus_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total FA+ steps over the counting submissions."""
    return SeasonInputs(spark, base_dir).figures(m.fa_plus_steps, "scores").select(
        "fa_plus_steps", *SCOPE)


FA_PLUS_STEPS_SQL = with_inputs() + """
SELECT sum(fantastic_plus)::BIGINT AS fa_plus_steps, player_id, tournament_year
FROM scores GROUP BY ALL"""


def submission_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counting submissions per player-season, repeats counted each time."""
    return SeasonInputs(spark, base_dir).figures(m.submission_count, "scores").select(
        "submission_count", *SCOPE)


SUBMISSION_COUNT_SQL = with_inputs() + """
SELECT count(*) AS submission_count, player_id, tournament_year FROM scores GROUP BY ALL"""


def season_report_frame(spark: SparkSession, base_dir: str, k: int = 75) -> DataFrame:
    return SeasonInputs(spark, base_dir).figures(m.season_report, "scores", "best", k=k)


def season_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All six headline figures per player-season, written as a table.

    The report is written (to ``out_dir``, or a new folder under the shared
    checkpoint folder) and read back, so consumers read the stored table.
    """
    return write_snapshot(spark, season_report_frame(spark, base_dir), "season_report",
                          out_dir, partition_by=["tournament_year"])


SEASON_REPORT_SQL = with_inputs(
    """sm AS (SELECT player_id, tournament_year, max(ex) AS max_ex,
       count(DISTINCT score_date) + max(CASE WHEN score_date IS NULL THEN 1 ELSE 0 END) AS session_count,
       sum(fantastic_plus) AS fa_plus_steps, count(*) AS submission_count
       FROM scores GROUP BY ALL)""",
    """bm AS (SELECT player_id, tournament_year, sum(points) AS total_points,
       sum(points) FILTER (WHERE rn <= 75) AS song_points FROM (
         SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year
                                      ORDER BY points DESC NULLS LAST, chart_id) AS rn
         FROM best) GROUP BY ALL)""") + """
SELECT coalesce(sm.player_id, bm.player_id) AS player_id,
       coalesce(sm.tournament_year, bm.tournament_year) AS tournament_year,
       max_ex, total_points::BIGINT AS total_points, song_points::BIGINT AS song_points,
       session_count::BIGINT AS session_count, fa_plus_steps::BIGINT AS fa_plus_steps,
       submission_count::BIGINT AS submission_count
FROM sm FULL JOIN bm ON sm.player_id = bm.player_id AND sm.tournament_year = bm.tournament_year"""


def season_delta(spark: SparkSession, base_dir: str, base: str = "2023",
                 target: str = "2024", k: int = 75) -> DataFrame:
    """Per player, target minus base season for song points and FA+ steps,
    with relative growth; every player with either season's export."""
    i = SeasonInputs(spark, base_dir, export_years=[base, target])

    def both(scores: DataFrame, best: DataFrame, by: list[str]) -> DataFrame:
        return m.song_points(best, by=by, k=k).join(m.fa_plus_steps(scores, by=by), by, "full")

    metrics = i.figures(both, "scores", "best")
    participants = i.exports.select("player_id").distinct()
    return m.season_delta(metrics, participants, base, target, ["song_points", "fa_plus_steps"])


SEASON_DELTA_SQL = with_inputs(
    """sp AS (SELECT player_id, tournament_year, sum(points) AS v FROM (
         SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year
                                      ORDER BY points DESC NULLS LAST, chart_id) AS rn
         FROM best) WHERE rn <= 75 GROUP BY ALL)""",
    """fa AS (SELECT player_id, tournament_year, sum(fantastic_plus) AS v FROM scores GROUP BY ALL)""",
    """ppl AS (SELECT DISTINCT player_id FROM latest WHERE tournament_year IN ('2023', '2024'))""",
    """vals AS (
       SELECT p.player_id, 'song_points' AS metric, b.v AS base_value, t.v AS target_value
       FROM ppl p LEFT JOIN sp b ON b.player_id = p.player_id AND b.tournament_year = '2023'
                  LEFT JOIN sp t ON t.player_id = p.player_id AND t.tournament_year = '2024'
       UNION ALL
       SELECT p.player_id, 'fa_plus_steps', b.v, t.v
       FROM ppl p LEFT JOIN fa b ON b.player_id = p.player_id AND b.tournament_year = '2023'
                  LEFT JOIN fa t ON t.player_id = p.player_id AND t.tournament_year = '2024')""") + """
SELECT player_id, metric, base_value::BIGINT AS base_value, target_value::BIGINT AS target_value,
       (target_value - base_value)::BIGINT AS difference,
       CASE WHEN base_value <> 0 THEN (target_value - base_value) / base_value END AS growth
FROM vals"""


def season_leaderboard(spark: SparkSession, base_dir: str, k: int = 75) -> DataFrame:
    """Every player of each export season ranked by song points."""
    sp = SeasonInputs(spark, base_dir).figures(m.song_points, "best", k=k)
    ranked = strict_position(sp, ["tournament_year"], "song_points")
    sizes = sp.groupBy("tournament_year").agg(F.count(F.lit(1)).alias("players"))
    return ranked.join(sizes, "tournament_year").select(
        *SCOPE, "song_points", "position", "players")


SEASON_LEADERBOARD_SQL = with_inputs(
    """sp AS (SELECT player_id, tournament_year, sum(points) AS song_points FROM (
         SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year
                                      ORDER BY points DESC NULLS LAST, chart_id) AS rn
         FROM best) WHERE rn <= 75 GROUP BY ALL)""") + """
SELECT player_id, tournament_year, song_points::BIGINT AS song_points,
       rank() OVER (PARTITION BY tournament_year ORDER BY song_points DESC NULLS LAST)::BIGINT AS position,
       count(*) OVER (PARTITION BY tournament_year)::BIGINT AS players
FROM sp"""


def country_leaderboard(spark: SparkSession, base_dir: str, k: int = 75) -> DataFrame:
    """Per export season and country: players taking part and the leader on
    song points (ties to the smaller player id)."""
    i = SeasonInputs(spark, base_dir)
    sp = i.figures(m.song_points, "best", k=k)
    players = i.tables.players.select("player_id", "country")
    df = sp.join(players, "player_id", "left")
    leader = F.min_by(F.struct("player_id", "song_points"),
                      F.struct(F.col("song_points").isNull(), -F.col("song_points"),
                               F.col("player_id")))
    out = df.groupBy("tournament_year", "country").agg(
        F.count(F.lit(1)).alias("players"), leader.alias("lead"),
        F.avg("song_points").alias("mean_song_points"))
    return out.select("tournament_year", "country", "players",
                      F.col("lead.player_id").alias("leader_id"),
                      F.col("lead.song_points").alias("leader_song_points"),
                      "mean_song_points")


COUNTRY_LEADERBOARD_SQL = with_inputs(
    """sp AS (SELECT player_id, tournament_year, sum(points) AS song_points FROM (
         SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year
                                      ORDER BY points DESC NULLS LAST, chart_id) AS rn
         FROM best) WHERE rn <= 75 GROUP BY ALL)""",
    """j AS (SELECT sp.*, p.country FROM sp LEFT JOIN players p USING (player_id))""") + """
SELECT tournament_year, country, count(*)::BIGINT AS players,
       arg_min(player_id, (song_points IS NULL, -song_points, player_id)) AS leader_id,
       arg_min(song_points, (song_points IS NULL, -song_points, player_id))::BIGINT AS leader_song_points,
       avg(song_points) AS mean_song_points
FROM j GROUP BY ALL"""


def current_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """The claim in force per player, season and metric, with its revision count."""
    return pick_claims(SeasonInputs(spark, base_dir).tables.stat_claims)


CURRENT_CLAIMS_SQL = """
SELECT player_id, tournament_year, metric, claim_id, claimed_value, claimed_at,
       count(*) OVER (PARTITION BY player_id, tournament_year, metric) AS revisions
FROM stat_claims
QUALIFY row_number() OVER (PARTITION BY player_id, tournament_year, metric
                           ORDER BY claimed_at DESC, claim_id DESC) = 1"""


def check_expectations(spark: SparkSession, base_dir: str, k: int = 75) -> DataFrame:
    """Each current claim next to the computed figure, and whether they agree."""
    i = SeasonInputs(spark, base_dir)
    actual = i.figures(m.season_report, "scores", "best", k=k)
    return compare_claims(pick_claims(i.tables.stat_claims), actual,
                 ["max_ex", "total_points", "song_points", "session_count"])


CHECK_EXPECTATIONS_SQL = with_inputs(
    """cur AS (SELECT * FROM stat_claims
       QUALIFY row_number() OVER (PARTITION BY player_id, tournament_year, metric
                                  ORDER BY claimed_at DESC, claim_id DESC) = 1)""",
    """sm AS (SELECT player_id, tournament_year, max(ex) AS max_ex,
       count(DISTINCT score_date) + max(CASE WHEN score_date IS NULL THEN 1 ELSE 0 END) AS session_count
       FROM scores GROUP BY ALL)""",
    """bm AS (SELECT player_id, tournament_year, sum(points) AS total_points,
       sum(points) FILTER (WHERE rn <= 75) AS song_points FROM (
         SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year
                                      ORDER BY points DESC NULLS LAST, chart_id) AS rn
         FROM best) GROUP BY ALL)""",
    """act AS (
       SELECT player_id, tournament_year, 'max_ex' AS metric, max_ex::DOUBLE AS actual FROM sm
       UNION ALL SELECT player_id, tournament_year, 'session_count', session_count::DOUBLE FROM sm
       UNION ALL SELECT player_id, tournament_year, 'total_points', total_points::DOUBLE FROM bm
       UNION ALL SELECT player_id, tournament_year, 'song_points', song_points::DOUBLE FROM bm)""") + """
SELECT c.player_id, c.tournament_year, c.metric, c.claimed_value AS expected, a.actual,
       coalesce(a.actual IS NOT NULL AND abs(c.claimed_value - a.actual) <= 1e-9, false) AS passed
FROM cur c LEFT JOIN act a USING (player_id, tournament_year, metric)"""


def rebalance_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live season's standings as scored, and as they would be if every
    submission were worth its chart's current value.

    A chart's published values travel with it as a short list, from which
    each submission takes the one in force when it arrived and the latest.
    The players' sums are stored once, as both rankings read them repeatedly.
    """
    checkpoint_root(spark)
    i = SeasonInputs(spark, base_dir)
    chart = ["tournament_year", "chart_id"]
    versions = i.tables.chart_catalog.groupBy(*chart).agg(
        F.collect_set(F.struct("published_at", "points")).alias("versions"))
    subs = i.feed().where(F.col("points").isNotNull()).join(versions, chart, "left")
    in_force = F.filter("versions", lambda v: v["published_at"] <= F.col("received_at"))
    old, new = F.array_max(in_force)["points"], F.array_max("versions")["points"]
    revalued = F.floor(F.col("points") * new / F.nullif(old, F.lit(0))).cast("long")
    best = (subs.withColumn("revalued", F.coalesce(revalued, "points"))
            .groupBy(*SCOPE, "chart_id").agg(F.max("points").alias("points"),
                                             F.max("revalued").alias("revalued")))
    sums = m.song_points(best, SCOPE).join(
        m.song_points(best, SCOPE, value="revalued", name="revalued_song_points"), SCOPE).checkpoint()
    ranked = strict_position(sums, ["tournament_year"], "song_points")
    ranked = strict_position(ranked, ["tournament_year"], "revalued_song_points", "revalued_position")
    return ranked.select(*SCOPE, "song_points", "revalued_song_points", "position",
                         "revalued_position")


REBALANCE_STANDINGS_SQL = with_inputs(
    """v AS (SELECT f.*, arg_max(c.points, c.published_at) FILTER (WHERE c.published_at <= f.received_at)
                      OVER (PARTITION BY f.event_id) AS old_value,
                    arg_max(c.points, c.published_at) OVER (PARTITION BY f.event_id) AS new_value
             FROM feed_scores f LEFT JOIN chart_catalog c USING (tournament_year, chart_id)
             WHERE f.points IS NOT NULL)""",
    """b AS (SELECT player_id, tournament_year, chart_id, max(points) AS points,
                    max(coalesce(floor(points * new_value / nullif(old_value, 0)), points)) AS revalued
             FROM v GROUP BY ALL)""",
    """r AS (SELECT *, row_number() OVER (PARTITION BY player_id, tournament_year ORDER BY points DESC) AS a,
                    row_number() OVER (PARTITION BY player_id, tournament_year ORDER BY revalued DESC) AS b
             FROM b)""",
    """s AS (SELECT player_id, tournament_year, sum(points) FILTER (WHERE a <= 75)::BIGINT AS song_points,
                    sum(revalued) FILTER (WHERE b <= 75)::BIGINT AS revalued_song_points
             FROM r GROUP BY ALL)""") + """
SELECT *, rank() OVER (PARTITION BY tournament_year ORDER BY song_points DESC) AS position,
       rank() OVER (PARTITION BY tournament_year ORDER BY revalued_song_points DESC) AS revalued_position
FROM s"""
