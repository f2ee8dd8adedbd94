"""The analytical base table: one row per player, chart and season with
submission aggregates and chart attributes, and the slices read from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.functions.columns import half_up_mean, padded_chart_id
from scoreboard.operators.catalog import stack_charts
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.sql_inputs import with_inputs
from scoreboard.plans.storage import write_snapshot

KEY = ["player_id", "tournament_year", "chart_id"]
BASE_COLUMNS = ["player_id", "id", "chart_id", "title", "subtitle", "difficulty", "level",
                "is_no_cmod", "point_value", "num_submissions", "min_ex", "avg_ex", "max_ex",
                "min_points", "avg_points", "max_points", "first_submit_timestamp",
                "last_submit_timestamp", "tournament_year"]


def base_table_frame(spark: SparkSession, base_dir: str,
                     slices: list[tuple[str, int]] | None = None) -> DataFrame:
    """Nine aggregates of the counting submissions per (player, season,
    chart), the catalog version's attributes and the composite id.

    Means are rounded half-up to two places from exact integer sums, so the
    result does not depend on the order a distributed sum met its values.

    With ``slices`` of (season, level), only their seasons' exports are read
    and only submissions on their charts are aggregated.
    """
    i = SeasonInputs(spark, base_dir, export_years=slices and sorted({season for season, _ in slices}))
    charts, scores = stack_charts(i.catalog), i.scores(keep_raw_ex=True)
    if slices:
        charts = charts.where(reduce(Column.__or__, [(F.col("tournament_year") == season) & (F.col("level") == level)
                                                     for season, level in slices]))
        scores = scores.join(charts.select("tournament_year", "chart_id"), ["tournament_year", "chart_id"], "left_semi")
    aggs = scores.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("num_submissions"),
        F.min("ex").alias("min_ex"),
        half_up_mean(F.sum("ex_raw"), F.count("ex_raw"), 1).alias("avg_ex"),
        F.max("ex").alias("max_ex"),
        F.min("points").alias("min_points"),
        half_up_mean(F.sum("points"), F.count("points"), 100).alias("avg_points"),
        F.max("points").alias("max_points"),
        F.min("date_added").alias("first_submit_timestamp"),
        F.max("date_added").alias("last_submit_timestamp"))
    out = aggs.join(charts, ["tournament_year", "chart_id"], "left")
    return out.withColumn("id", padded_chart_id("tournament_year", "chart_id")).select(*BASE_COLUMNS)


def base_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The base table, written partitioned by season and returned as stored."""
    return write_snapshot(spark, base_table_frame(spark, base_dir), "base_table", out_dir,
                          partition_by=["tournament_year"])


_HALF_UP = "sign({s}) * ((abs({s}) * {m2} + {n}) // (2 * {n})) / 100.0"
BASE_TABLE_SQL = with_inputs(
    """agg AS (SELECT player_id, tournament_year, chart_id, count(*) AS num_submissions,
       min(ex) AS min_ex, sum(ex_raw) AS s_ex, count(ex_raw) AS n_ex, max(ex) AS max_ex,
       min(points) AS min_points, sum(points) AS s_pt, count(points) AS n_pt,
       max(points) AS max_points, min(date_added) AS first_submit_timestamp,
       max(date_added) AS last_submit_timestamp FROM scores GROUP BY ALL)""",
    f"""bt AS (SELECT a.player_id,
       a.tournament_year || CASE WHEN length(a.chart_id::VARCHAR) < 3
                                 THEN lpad(a.chart_id::VARCHAR, 3, '0')
                                 ELSE a.chart_id::VARCHAR END AS id,
       a.chart_id, c.title, c.subtitle, c.difficulty, c.level, c.is_no_cmod,
       c.points AS point_value, a.num_submissions, a.min_ex,
       CASE WHEN n_ex > 0 THEN {_HALF_UP.format(s='s_ex', m2=2, n='n_ex')} END AS avg_ex,
       a.max_ex, a.min_points,
       CASE WHEN n_pt > 0 THEN {_HALF_UP.format(s='s_pt', m2=200, n='n_pt')} END AS avg_points,
       a.max_points, a.first_submit_timestamp, a.last_submit_timestamp, a.tournament_year
       FROM agg a LEFT JOIN catalog_cur c USING (tournament_year, chart_id))""")
BASE_TABLE_SQL = BASE_TABLE_SQL + "SELECT * FROM bt"

# Season and level slices inspected by default.
DEFAULT_SLICES = [("2023", 14), ("2023", 13), ("2023", 15), ("2024", 15)]


def level_distribution(spark: SparkSession, base_dir: str,
                       slices: list[tuple[str, int]] | None = None) -> DataFrame:
    """Base-table rows of chosen (season, level) slices, by ascending max EX."""
    return (base_table_frame(spark, base_dir, slices or DEFAULT_SLICES)
            .select("player_id", "tournament_year", "level", "id", "chart_id", "title",
                    "point_value", "max_ex", "max_points")
            .orderBy("tournament_year", "level", F.col("max_ex").asc_nulls_first()))


LEVEL_DISTRIBUTION_SQL = BASE_TABLE_SQL.rsplit("SELECT * FROM bt", 1)[0] + """
SELECT player_id, tournament_year, level, id, chart_id, title, point_value, max_ex, max_points
FROM bt WHERE (tournament_year, level) IN (('2023', 14), ('2023', 13), ('2023', 15), ('2024', 15))"""


def reconcile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: best-score rows against base-table rows, and whether they
    match (a top score after the cutoff makes them differ)."""
    i = SeasonInputs(spark, base_dir)
    best = i.best().groupBy("tournament_year").agg(F.count(F.lit(1)).alias("best_score_rows"))
    base = (i.scores().select(*KEY).distinct().groupBy("tournament_year")
            .agg(F.count(F.lit(1)).alias("base_table_rows")))
    out = best.join(base, "tournament_year", "full")
    b = F.coalesce("best_score_rows", F.lit(0))
    t = F.coalesce("base_table_rows", F.lit(0))
    return out.select("tournament_year", b.alias("best_score_rows"), t.alias("base_table_rows"),
                      (b == t).alias("matches"))


RECONCILE_COUNTS_SQL = with_inputs(
    """b AS (SELECT tournament_year, count(*) AS n FROM best GROUP BY ALL)""",
    """t AS (SELECT tournament_year, count(*) AS n FROM
             (SELECT DISTINCT player_id, tournament_year, chart_id FROM scores) GROUP BY ALL)""") + """
SELECT coalesce(b.tournament_year, t.tournament_year) AS tournament_year,
       coalesce(b.n, 0) AS best_score_rows, coalesce(t.n, 0) AS base_table_rows,
       coalesce(b.n, 0) = coalesce(t.n, 0) AS matches
FROM b FULL JOIN t ON b.tournament_year = t.tournament_year"""
