"""Statistics per difficulty level: EX spread, clears and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.functions.columns import exact_mean
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.sql_inputs import with_inputs

SCOPE = ["player_id", "tournament_year"]


def level_stats(best: DataFrame, by: list[str]) -> DataFrame:
    """Lowest, mean (unrounded, exact from integer hundredths) and highest
    best-score EX per group, in one aggregate."""
    return best.groupBy(*by).agg(
        F.min("ex").alias("min_ex"),
        exact_mean(F.sum("ex_raw"), F.count("ex_raw"), 100).alias("avg_ex"),
        F.max("ex").alias("max_ex"))


def _level_best(spark, base_dir):
    return SeasonInputs(spark, base_dir).best({"level": "meter"}, keep_raw_ex=True)


def avg_ex_per_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unrounded mean best-score EX per level, per player-season."""
    return level_stats(_level_best(spark, base_dir), [*SCOPE, "level"]).select(
        "level", "avg_ex", *SCOPE)


def min_ex_per_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest best-score EX per level, per player-season."""
    return level_stats(_level_best(spark, base_dir), [*SCOPE, "level"]).select(
        "level", "min_ex", *SCOPE)


def max_ex_per_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest best-score EX per level, per player-season."""
    return level_stats(_level_best(spark, base_dir), [*SCOPE, "level"]).select(
        "level", "max_ex", *SCOPE)


_LEVEL_STATS = """ls AS (SELECT player_id, tournament_year, level, min(ex) AS min_ex,
   sum(ex_raw)::DOUBLE / (count(ex_raw)::DOUBLE * 100) AS avg_ex, max(ex) AS max_ex
   FROM best GROUP BY ALL)"""
AVG_EX_PER_LEVEL_SQL = with_inputs(_LEVEL_STATS) + "SELECT level, avg_ex, player_id, tournament_year FROM ls"
MIN_EX_PER_LEVEL_SQL = with_inputs(_LEVEL_STATS) + "SELECT level, min_ex, player_id, tournament_year FROM ls"
MAX_EX_PER_LEVEL_SQL = with_inputs(_LEVEL_STATS) + "SELECT level, max_ex, player_id, tournament_year FROM ls"


def level_delta(spark: SparkSession, base_dir: str, base: str = "2023",
                target: str = "2024") -> DataFrame:
    """Per player and level of the base season: target minus base for the
    lowest, mean and highest best-score EX (NULL without target data)."""
    stats = level_stats(_level_best(spark, base_dir), [*SCOPE, "level"])
    b = stats.where(F.col("tournament_year") == base).drop("tournament_year")
    t = stats.where(F.col("tournament_year") == target).drop("tournament_year")
    t = t.select("player_id", "level", *[F.col(c).alias(f"t_{c}") for c in
                                         ["min_ex", "avg_ex", "max_ex"]])
    out = b.join(t, ["player_id", "level"], "left")
    return out.select("player_id", "level",
                      *[(F.col(f"t_{c}") - F.col(c)).alias(f"{c}_diff")
                        for c in ["min_ex", "avg_ex", "max_ex"]])


LEVEL_DELTA_SQL = with_inputs(_LEVEL_STATS) + """
SELECT b.player_id, b.level, t.min_ex - b.min_ex AS min_ex_diff, t.avg_ex - b.avg_ex AS avg_ex_diff,
       t.max_ex - b.max_ex AS max_ex_diff
FROM ls b LEFT JOIN ls t ON t.player_id = b.player_id AND t.level = b.level
                         AND t.tournament_year = '2024'
WHERE b.tournament_year = '2023'"""


def _with_catalog_level(i: SeasonInputs, df: DataFrame) -> DataFrame:
    levels = i.catalog.select("tournament_year", "chart_id", "level")
    return df.join(levels, ["tournament_year", "chart_id"], "left")


def ex_histogram_per_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions per season, level and one-point EX bucket (100.00 has its
    own bucket 100), over all players and sources."""
    i = SeasonInputs(spark, base_dir)
    uni = _with_catalog_level(i, i.unified(keep_raw_ex=True).where(F.col("ex_raw").isNotNull()))
    bucket = F.floor(F.col("ex_raw") / 100).cast("int")
    return (uni.groupBy("tournament_year", "level", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("submissions")))


EX_HISTOGRAM_PER_LEVEL_SQL = with_inputs() + """
SELECT u.tournament_year, c.level, floor(u.ex_raw / 100)::INTEGER AS bucket, count(*) AS submissions
FROM unified u LEFT JOIN catalog_cur c USING (tournament_year, chart_id)
WHERE u.ex_raw IS NOT NULL GROUP BY ALL"""


def clear_type_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each clear type among a season-level's submissions."""
    i = SeasonInputs(spark, base_dir)
    uni = _with_catalog_level(i, i.unified())
    counts = uni.groupBy("tournament_year", "level", "clear_type").agg(
        F.count(F.lit(1)).alias("submissions"))
    # The aggregated table has a handful of rows per season and level.
    w = Window.partitionBy("tournament_year", "level")
    return counts.withColumn("share", F.col("submissions") / F.sum("submissions").over(w))


CLEAR_TYPE_DISTRIBUTION_SQL = with_inputs() + """
SELECT tournament_year, level, clear_type, count(*) AS submissions,
       count(*) / sum(count(*)) OVER (PARTITION BY tournament_year, level) AS share
FROM unified u LEFT JOIN catalog_cur c USING (tournament_year, chart_id)
GROUP BY tournament_year, level, clear_type"""


def approx_ex_quantiles_per_level(spark: SparkSession, base_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate EX median, 90th and 99th percentile of best scores per
    season and level across all players.

    ``percentile_approx`` keeps a bounded-size sketch per group and merges
    sketches across partitions, so a huge level costs no more memory than a
    small one; with the default accuracy each returned value's rank is
    within n/10000 of the exact one.
    """
    best = SeasonInputs(spark, base_dir).best({"level": "meter"})
    q = F.percentile_approx("ex", [0.5, 0.9, 0.99], accuracy)
    out = best.groupBy("tournament_year", "level").agg(
        F.count("ex").alias("n"), q.alias("q"))
    return out.select("tournament_year", "level", "n", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def hardest_clear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player-season: the highest level cleared and how many distinct
    charts were cleared at it (NULL and 0 without a clear)."""
    i = SeasonInputs(spark, base_dir)
    uni = _with_catalog_level(i, i.unified())
    clears = (uni.where((F.col("clear_type") >= 1) & F.col("level").isNotNull())
              .groupBy(*SCOPE, "level").agg(F.count_distinct("chart_id").alias("charts")))
    top = clears.groupBy(*SCOPE).agg(F.max_by(F.struct("level", "charts"), "level").alias("h"))
    players = uni.select(*SCOPE).distinct()
    out = players.join(top, SCOPE, "left")
    return out.select(*SCOPE, F.col("h.level").alias("hardest_level"),
                      F.coalesce(F.col("h.charts"), F.lit(0)).alias("cleared_charts"))


HARDEST_CLEAR_SQL = with_inputs(
    """u AS (SELECT u.*, c.level FROM unified u LEFT JOIN catalog_cur c USING (tournament_year, chart_id))""",
    """cl AS (SELECT player_id, tournament_year, level, count(DISTINCT chart_id) AS charts FROM u
              WHERE clear_type >= 1 AND level IS NOT NULL GROUP BY ALL)""",
    """top AS (SELECT player_id, tournament_year, max(level) AS hardest_level,
                      arg_max(charts, level) AS cleared_charts FROM cl GROUP BY ALL)""") + """
SELECT p.player_id, p.tournament_year, top.hardest_level, coalesce(top.cleared_charts, 0) AS cleared_charts
FROM (SELECT DISTINCT player_id, tournament_year FROM u) p
LEFT JOIN top USING (player_id, tournament_year)"""


def technique_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, season and step technique, the mean best EX on its charts
    beside the player's usual EX at the same levels.

    The usual EX is a mean over the player-season's charts of one level, at
    most as many as the season has.
    """
    i = SeasonInputs(spark, base_dir)
    chart = ["tournament_year", "chart_id"]
    best = (i.unified(keep_raw_ex=True).where(F.col("ex_raw").isNotNull())
            .groupBy("player_id", *chart).agg(F.max("ex_raw").alias("best")))
    techniques = F.array_distinct(F.filter(
        F.transform(F.split("tech_description", ","), lambda t: F.lower(F.trim(t))), lambda t: t != ""))
    charts = i.catalog.select(*chart, "level", techniques.alias("techniques"))
    same_level = Window.partitionBy("player_id", "tournament_year", "level")
    rated = best.join(charts, chart).withColumn(
        "usual", exact_mean(F.sum("best").over(same_level), F.count("best").over(same_level), 100))
    return (rated.withColumn("technique", F.explode("techniques"))
            .groupBy("player_id", "tournament_year", "technique").agg(
                F.count(F.lit(1)).alias("charts"),
                exact_mean(F.sum("best"), F.count("best"), 100).alias("mean_ex"),
                F.avg("usual").alias("usual_ex")))


TECHNIQUE_PROFILE_SQL = with_inputs(
    """b AS (SELECT player_id, tournament_year, chart_id, max(ex_raw) / 100 AS best FROM unified
             WHERE ex_raw IS NOT NULL GROUP BY ALL)""",
    """r AS (SELECT b.*, c.tech_description,
                    avg(best) OVER (PARTITION BY player_id, tournament_year, c.level) AS usual
             FROM b JOIN catalog_cur c USING (tournament_year, chart_id))""",
    """t AS (SELECT DISTINCT player_id, tournament_year, chart_id, best, usual,
                    lower(trim(unnest(string_split(tech_description, ',')))) AS technique FROM r)""") + """
SELECT player_id, tournament_year, technique, count(*) AS charts, avg(best) AS mean_ex,
       avg(usual) AS usual_ex
FROM t WHERE technique <> '' GROUP BY ALL"""
