"""Chart popularity, retention, pack completion and songs across seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreboard.functions.columns import exact_mean
from scoreboard.functions.text import song_key
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.sql_inputs import with_inputs
from scoreboard.plans.storage import write_snapshot

SCOPE = ["player_id", "tournament_year"]
CHART = ["tournament_year", "chart_id"]


def chart_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season chart: submissions, distinct players, full marks, mean EX
    and whether the chart is in the catalog, over all sources."""
    i = SeasonInputs(spark, base_dir)
    uni = i.unified(keep_raw_ex=True)
    out = uni.groupBy(*CHART).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_distinct("player_id").alias("players"),
        F.count_if(F.col("ex_raw") == 10000).alias("full_marks"),
        exact_mean(F.sum("ex_raw"), F.count("ex_raw"), 100).alias("mean_ex"))
    keys = i.tables.chart_catalog.select(*CHART).distinct().withColumn("in_catalog", F.lit(True))
    out = out.join(keys, CHART, "left")
    return out.withColumn("in_catalog", F.coalesce("in_catalog", F.lit(False)))


CHART_POPULARITY_SQL = with_inputs() + """
SELECT tournament_year, chart_id, count(*) AS submissions, count(DISTINCT player_id) AS players,
       count(*) FILTER (WHERE ex_raw = 10000) AS full_marks,
       sum(ex_raw)::DOUBLE / (count(ex_raw)::DOUBLE * 100) AS mean_ex,
       EXISTS (SELECT 1 FROM chart_catalog c WHERE c.tournament_year = u.tournament_year
               AND c.chart_id = u.chart_id) AS in_catalog
FROM unified u GROUP BY ALL"""


def approx_distinct_players_per_chart(spark: SparkSession, base_dir: str,
                                      lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct players per season chart with mergeable HLL
    sketches: partial sketches are built per partition and merged, so even
    the hottest chart costs a bounded sketch.  Small counts are held as
    exact coupon lists inside the sketch; ``lg_config_k=14`` keeps the
    relative standard error near 0.8% with 16 KB per chart and partition."""
    uni = SeasonInputs(spark, base_dir).unified()
    out = uni.groupBy(*CHART).agg(F.hll_sketch_agg("player_id", lg_config_k).alias("_s"))
    return out.select(*CHART, F.hll_sketch_estimate("_s").cast("double").alias("players_estimate"))


def season_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players returning from each season to the next.

    Participation is an export for an export season or any live-log row for
    the running season.  Consecutive pairs come from the seasons table.
    """
    i = SeasonInputs(spark, base_dir)
    part = (i.tables.score_exports.select(*SCOPE)
            .unionByName(i.tables.score_feed.select(*SCOPE)).distinct())
    # One row per season: bounded by the number of tournament years.
    order = Window.orderBy("tournament_year")
    pairs = (i.seasons.select("tournament_year")
             .withColumn("to_year", F.lead("tournament_year").over(order))
             .where(F.col("to_year").isNotNull())
             .withColumnRenamed("tournament_year", "from_year"))
    pairs = F.broadcast(pairs)
    frm = part.join(pairs, part.tournament_year == pairs.from_year).select(
        "player_id", "from_year", "to_year")
    to = part.select("player_id", F.col("tournament_year").alias("to_year"), F.lit(True).alias("_in_to"))
    back = frm.join(to, ["player_id", "to_year"], "left")
    from_counts = back.groupBy("from_year", "to_year").agg(
        F.count(F.lit(1)).alias("from_players"), F.count("_in_to").alias("returning"))
    to_rows = part.join(pairs, part.tournament_year == pairs.to_year).select(
        "player_id", "from_year", "to_year")
    fr = part.select("player_id", F.col("tournament_year").alias("from_year"))
    new = (to_rows.join(fr, ["player_id", "from_year"], "left_anti")
           .groupBy("from_year", "to_year").agg(F.count(F.lit(1)).alias("new_players")))
    out = pairs.join(from_counts, ["from_year", "to_year"], "left").join(
        new, ["from_year", "to_year"], "left")
    fp = F.coalesce("from_players", F.lit(0))
    ret = F.coalesce("returning", F.lit(0))
    return out.select("from_year", "to_year", fp.alias("from_players"), ret.alias("returning"),
                      F.coalesce("new_players", F.lit(0)).alias("new_players"),
                      F.when(fp > 0, ret / fp).alias("retention"))


SEASON_RETENTION_SQL = """
WITH part AS (SELECT DISTINCT player_id, tournament_year FROM
                (SELECT player_id, tournament_year FROM score_exports
                 UNION ALL SELECT player_id, tournament_year FROM score_feed)),
pairs AS (SELECT tournament_year AS from_year,
                 lead(tournament_year) OVER (ORDER BY tournament_year) AS to_year FROM seasons),
c AS (SELECT from_year, to_year,
  (SELECT count(*) FROM part WHERE tournament_year = from_year) AS n_from,
  (SELECT count(*) FROM part a JOIN part b USING (player_id)
   WHERE a.tournament_year = from_year AND b.tournament_year = to_year) AS n_back,
  (SELECT count(*) FROM part b WHERE b.tournament_year = to_year AND NOT EXISTS
     (SELECT 1 FROM part a WHERE a.player_id = b.player_id AND a.tournament_year = from_year))
     AS n_new
  FROM pairs WHERE to_year IS NOT NULL)
SELECT from_year, to_year, n_from AS from_players, n_back AS "returning", n_new AS new_players,
       CASE WHEN n_from > 0 THEN n_back / n_from END AS retention
FROM c"""


def pack_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player, season and pack: distinct charts played out of the pack's
    published charts."""
    i = SeasonInputs(spark, base_dir)
    packs = i.catalog.select(*CHART, "pack")
    played = (i.unified().select(*SCOPE, "chart_id").distinct().join(packs, CHART)
              .groupBy(*SCOPE, "pack").agg(F.count(F.lit(1)).alias("played")))
    sizes = packs.groupBy("tournament_year", "pack").agg(F.count(F.lit(1)).alias("pack_charts"))
    sizes = sizes.withColumnRenamed("tournament_year", "_y").withColumnRenamed("pack", "_p")
    out = played.join(sizes, (F.col("tournament_year") == F.col("_y"))
                      & F.col("pack").eqNullSafe(F.col("_p")), "left")
    return out.select(*SCOPE, "pack", "played", "pack_charts",
                      (F.col("played") / F.col("pack_charts")).alias("completion"))


PACK_COMPLETION_SQL = with_inputs(
    """pl AS (SELECT u.player_id, u.tournament_year, c.pack, count(DISTINCT u.chart_id) AS played
              FROM unified u JOIN catalog_cur c USING (tournament_year, chart_id) GROUP BY ALL)""",
    """sz AS (SELECT tournament_year, pack, count(*) AS pack_charts FROM catalog_cur GROUP BY ALL)""") + """
SELECT pl.player_id, pl.tournament_year, pl.pack, pl.played, sz.pack_charts,
       pl.played / sz.pack_charts AS completion
FROM pl LEFT JOIN sz ON sz.tournament_year = pl.tournament_year
                    AND sz.pack IS NOT DISTINCT FROM pl.pack"""


def song_progress_across_seasons(spark: SparkSession, base_dir: str, base: str = "2023",
                                 target: str = "2024") -> DataFrame:
    """Per player and song played in both seasons, best EX in each and the
    change; songs are matched by folded title, artist and difficulty."""
    scores = SeasonInputs(spark, base_dir).scores(
        {"title": "title", "artist": "artist", "difficulty": "difficulty"})
    scores = scores.where(F.col("tournament_year").isin(base, target))
    # Fold each distinct (title, artist, difficulty) once - a few thousand
    # songs - rather than every submission; NULL parts never match the join,
    # as a NULL key would be dropped anyway.
    parts = ["title", "artist", "difficulty"]
    songs = (scores.select(*parts).distinct()
             .withColumn("song_key", song_key(*parts)).where(F.col("song_key").isNotNull()))
    keyed = scores.join(songs, parts)
    best = keyed.groupBy("player_id", "song_key").agg(
        F.max(F.when(F.col("tournament_year") == base, F.col("ex"))).alias("ex_base"),
        F.max(F.when(F.col("tournament_year") == target, F.col("ex"))).alias("ex_target"),
        F.count_if(F.col("tournament_year") == base).alias("_nb"),
        F.count_if(F.col("tournament_year") == target).alias("_nt"))
    both = best.where((F.col("_nb") > 0) & (F.col("_nt") > 0))
    return both.select("player_id", "song_key", F.col("ex_base").alias(f"ex_{base}"),
                       F.col("ex_target").alias(f"ex_{target}"),
                       (F.col("ex_target") - F.col("ex_base")).alias("ex_diff"))


def song_id_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog versions of songs that recur in two or more seasons, with the
    song's chart id in each season."""
    cat = SeasonInputs(spark, base_dir).catalog
    keyed = cat.select(song_key("title", "artist", "difficulty").alias("song_key"),
                       *CHART).where(F.col("song_key").isNotNull())
    seasons = keyed.groupBy("song_key").agg(
        F.count_distinct("tournament_year").alias("seasons_present"))
    return (keyed.join(seasons.where(F.col("seasons_present") >= 2), "song_key")
            .select("song_key", *CHART, "seasons_present"))


DASHBOARD_DIMENSIONS = {"tournament_year": "all_seasons", "country": "all_countries",
                        "level": "all_levels"}


def dashboard_cube(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Activity and accuracy by season, country and level with every subtotal,
    written as the dashboard's table and returned as stored.

    A dimension that a row sums over is NULL and flagged by its ``all_``
    column.  Submissions are first reduced per player and chart, so the cube
    multiplies those few rows and not the submissions.
    """
    i = SeasonInputs(spark, base_dir)
    plays = i.unified(keep_raw_ex=True).groupBy(*SCOPE, "chart_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("ex_raw").alias("n_ex"),
        F.sum("ex_raw").alias("total_ex"), F.count_if(F.col("ex_raw") == 10000).alias("full"))
    rows = (plays.join(i.catalog.select(*CHART, "level"), CHART, "left")
            .join(i.tables.players.select("player_id", "country"), "player_id", "left"))
    flags = [(F.grouping(c) == 1).alias(flag) for c, flag in DASHBOARD_DIMENSIONS.items()]
    cube = rows.cube(*DASHBOARD_DIMENSIONS).agg(
        *flags, F.sum("n").alias("submissions"), F.count_distinct("player_id").alias("players"),
        F.sum("full").alias("full_marks"),
        exact_mean(F.sum("total_ex"), F.sum("n_ex"), 100).alias("mean_ex"))
    return write_snapshot(spark, cube, "dashboard_cube", out_dir)


DASHBOARD_CUBE_SQL = with_inputs() + """
SELECT tournament_year, country, level, grouping(tournament_year) = 1 AS all_seasons,
       grouping(country) = 1 AS all_countries, grouping(level) = 1 AS all_levels,
       count(*) AS submissions, count(DISTINCT player_id) AS players,
       count(*) FILTER (WHERE ex_raw = 10000) AS full_marks, avg(ex_raw) / 100 AS mean_ex
FROM unified LEFT JOIN (SELECT tournament_year, chart_id, level FROM catalog_cur)
               USING (tournament_year, chart_id)
     LEFT JOIN (SELECT player_id, country FROM players) USING (player_id)
GROUP BY CUBE (tournament_year, country, level)"""
