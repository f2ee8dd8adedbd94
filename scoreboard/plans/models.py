"""Model-based summaries: EX trend over levels, joint chart difficulty and
player skill, and a regression that predicts EX on unplayed charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.functions.text import song_key
from scoreboard.operators.metrics import top_k
from scoreboard.operators.models import additive_effects, alternating_difficulty, ols_by_group
from scoreboard.plans.base import base_table_frame
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.sql_inputs import with_inputs
from scoreboard.plans.storage import write_snapshot
from scoreboard.session import checkpoint_root, run_folder
from scoreboard.sources.exports import export_charts

SCOPE = ["player_id", "tournament_year"]


def level_ex_trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player-season, a least-squares line of each chart entry's best
    EX against its level, with R squared."""
    scores = SeasonInputs(spark, base_dir).scores({"level": "meter"}, keep_raw_ex=True,
                                                  with_position=True)
    points = (scores.groupBy(*SCOPE, "entry_pos")
              .agg(F.max("ex_raw").alias("y"), F.first("level").alias("x"))
              .where(F.col("y").isNotNull() & F.col("x").isNotNull()))
    return ols_by_group(points, SCOPE, "x", "y")


LEVEL_EX_TREND_FIT_SQL = with_inputs(
    """ep AS (SELECT player_id, tournament_year, entry_pos, e.meter AS x, unnest(e.scores) AS s
              FROM entries)""",
    """pts AS (SELECT ep.player_id, ep.tournament_year, ep.entry_pos, any_value(x) AS x,
                      max(s.ex)::HUGEINT AS y
               FROM ep LEFT JOIN seasons se USING (tournament_year)
               WHERE se.cutoff_date IS NULL OR """ + "CAST(CASE WHEN regexp_full_match(s.dateAdded, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z') THEN try_strptime(s.dateAdded, "
    "'%Y-%m-%dT%H:%M:%S.%gZ') END AS DATE) <= se.cutoff_date" + """
               GROUP BY ALL HAVING max(s.ex) IS NOT NULL AND any_value(x) IS NOT NULL)""",
    """st AS (SELECT player_id, tournament_year, count(*)::HUGEINT AS n, sum(x)::HUGEINT AS sx,
                     sum(y) AS sy, sum(x * x)::HUGEINT AS sxx, sum(x * y) AS sxy, sum(y * y) AS syy,
                     count(DISTINCT x) AS dx FROM pts GROUP BY ALL)""") + """
SELECT player_id, tournament_year, n::BIGINT AS points,
       (n * sxy - sx * sy)::DOUBLE / (n * sxx - sx * sx)::DOUBLE / 100.0 AS slope,
       (sy * sxx - sx * sxy)::DOUBLE / (n * sxx - sx * sx)::DOUBLE / 100.0 AS intercept,
       CASE WHEN n * syy - sy * sy > 0 THEN
         (n * sxy - sx * sy)::DOUBLE * (n * sxy - sx * sy)::DOUBLE
         / ((n * sxx - sx * sx)::DOUBLE * (n * syy - sy * sy)::DOUBLE) END AS r2
FROM st WHERE dx >= 2"""


def chart_difficulty_estimate(spark: SparkSession, base_dir: str, max_iter: int = 500,
                              tol: float = 1e-3) -> DataFrame:
    """Each chart's effective difficulty and each player's skill, fitted
    jointly from every player's best EX per chart (exports and live log)
    under ``ex = skill - difficulty`` by alternating refits until stable.

    A chart's difficulty is in EX points relative to the season's average
    chart; a player's skill is the EX they would get on an average chart.
    Returns one row per chart (``entity='chart'``) and per player-season
    (``entity='player'``).
    """
    checkpoint_root(spark)
    i = SeasonInputs(spark, base_dir)
    obs = (i.unified().where(F.col("ex").isNotNull())
           .groupBy(*SCOPE, "chart_id").agg(F.max("ex").alias("ex")))
    skills, charts, iterations = alternating_difficulty(
        obs, "player_id", "chart_id", "ex", max_iter=max_iter, tol=tol, group=["tournament_year"])
    c = charts.select(F.lit("chart").alias("entity"), "tournament_year",
                      F.col("chart_id").alias("id"), F.col("difficulty").alias("estimate"),
                      "observations")
    p = skills.select(F.lit("player").alias("entity"), "tournament_year",
                      F.col("player_id").alias("id"), F.col("skill").alias("estimate"),
                      "observations")
    return c.unionByName(p).withColumn("iterations", F.lit(iterations))


FEATURES = ["level", "point_value", "max_bpm", "no_cmod", "prior_mean_ex", "prior_charts",
            "has_prior", "season_mean_level"]
CHART = ["tournament_year", "chart_id"]


def chart_features(catalog: DataFrame, test_fraction: float, seed: int) -> DataFrame:
    """Each season chart's attributes, and whether its song is held out.

    Songs return under new chart ids every season, so the split goes by the
    song: a held-out one is unknown to the model in all seasons.
    """
    song = F.coalesce(song_key("title", "artist", "difficulty"), F.concat_ws("/", *CHART))
    number = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(name) for c, name in
              [("level", "level"), ("points", "point_value"), ("max_bpm", "max_bpm"),
               ("is_no_cmod", "no_cmod")]]
    held_out = F.pmod(F.xxhash64(song, F.lit(seed)), F.lit(1000)) < int(test_fraction * 1000)
    return catalog.select(*CHART, *number, held_out.alias("held_out"))


def with_player_record(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Add each player's record in ``known`` scores: mean best EX and charts
    played in the season before, and the mean level played this season."""
    record = known.groupBy(*SCOPE).agg(
        F.avg("max_ex").alias("prior_mean_ex"), F.count(F.lit(1)).cast("double").alias("prior_charts"),
        F.avg("level").alias("season_mean_level"))
    prior = record.drop("season_mean_level").withColumn(
        "tournament_year", (F.col("tournament_year").cast("int") + 1).cast("string"))
    return (pairs.join(prior, SCOPE, "left")
            .join(record.select(*SCOPE, "season_mean_level"), SCOPE, "left")
            .withColumn("has_prior", F.col("prior_mean_ex").isNotNull().cast("double"))
            .fillna(0.0, ["prior_mean_ex", "prior_charts", "season_mean_level"]))


def ex_prediction_model(spark: SparkSession, base_dir: str, test_fraction: float = 0.2,
                        seed: int = 7) -> DataFrame:
    """Predict the best EX a player would reach on charts they have not played.

    A gradient-boosted regression tree model learns from the base table.  The
    result holds two kinds of pairs: charts in a player's export without a
    counting score (``max_ex`` is NULL), and played charts of songs the model
    never saw, whose ``max_ex`` shows how good the predictions are.  Charts
    missing from the catalog have no features and are left out.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    i = SeasonInputs(spark, base_dir)
    table = base_table_frame(spark, base_dir).select(*SCOPE, "chart_id", "max_ex")
    played = table.where(F.col("max_ex").isNotNull())
    unplayed = (export_charts(i.tables.score_exports, {"chart_id": "id"}).distinct()
                .join(table, [*SCOPE, "chart_id"], "left_anti")
                .withColumn("max_ex", F.lit(None).cast("double")))
    pairs = played.unionByName(unplayed).join(
        chart_features(i.catalog, test_fraction, seed), CHART)
    seen = F.col("max_ex").isNotNull() & ~F.col("held_out")
    data = with_player_record(pairs, pairs.where(seen))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="max_ex", maxIter=30, maxDepth=5, seed=seed),
    ]).fit(data.where(seen))
    return model.transform(data.where(~seen)).select(*SCOPE, "chart_id", "max_ex", "prediction")


def chart_recommendations(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          n: int = 10, k: int = 75, withheld: int = 10) -> DataFrame:
    """The ``n`` unplayed charts likely to raise each live player's song points most.

    What a player would earn is the chart's value times a learned share: the
    chart's own mean share plus what the player usually adds to it.  Charts that
    nobody has played take the mean of their level.  One of ``withheld`` played
    pairs is kept from learning; the table ``errors`` says how far the estimate
    is off on those, next to guessing the chart's mean points.

    A season's chart list is published by the tournament and does not grow with
    the players.  It is sent to every task as one array per season, and each
    player's candidates are picked from it in place.
    """
    out = (out_dir or run_folder(spark, "chart_recommendations")).rstrip("/")
    i = SeasonInputs(spark, base_dir)
    charts = i.catalog.select(*CHART, "level", F.col("points").alias("value"))
    best = (i.feed().where(F.col("points").isNotNull())
            .groupBy(*SCOPE, "chart_id").agg(F.max("points").alias("points")))
    best = write_snapshot(spark, best, "best_points", f"{out}/best_points")

    pairs = (best.join(charts.where(F.col("value") > 0), CHART)
             .withColumn("share", F.col("points") / F.col("value"))
             .withColumn("known", F.pmod(F.xxhash64(*SCOPE, "chart_id"), F.lit(withheld)) != 0))
    seen = pairs.where("known")
    items, players = additive_effects(seen, SCOPE, CHART, "share")
    levels = (items.join(charts, CHART).groupBy("tournament_year", "level")
              .agg(F.avg("item_effect").alias("level_effect")))
    rated = (charts.join(items, CHART, "left").join(levels, ["tournament_year", "level"], "left")
             .withColumn("effect", F.coalesce("item_effect", "level_effect", F.lit(0.0)))
             .select(*CHART, "value", "effect"))
    rated = write_snapshot(spark, rated, "rated_charts", f"{out}/rated_charts")

    def expected(value: F.Column, effect: F.Column) -> F.Column:
        share = effect + F.coalesce("player_effect", F.lit(0.0))
        return value * F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0))

    means = seen.groupBy(*CHART).agg(F.avg("points").alias("mean_points"))
    tested = (pairs.where("NOT known").join(means, CHART).join(rated.drop("value"), CHART)
              .join(players, SCOPE, "left"))
    errors = tested.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("points") - expected(F.col("value"), F.col("effect")))).alias("estimate_error"),
        F.avg(F.abs(F.col("points") - F.col("mean_points"))).alias("chart_mean_error"))
    write_snapshot(spark, errors, "errors", f"{out}/errors")

    top = top_k(best, SCOPE, [F.col("points").desc(), F.col("chart_id")], k)
    totals = top.groupBy(*SCOPE).agg(
        F.sum("points").alias("song_points"), F.count(F.lit(1)).alias("counted"),
        F.min("points").alias("least"))
    played = (i.tables.score_feed.groupBy(*SCOPE)
              .agg(F.collect_set("chart_id").alias("played")))
    listed = rated.groupBy("tournament_year").agg(
        F.collect_list(F.struct("chart_id", "value", "effect")).alias("charts"))
    rows = (totals.join(played, SCOPE).join(players, SCOPE, "left")
            .join(F.broadcast(listed), "tournament_year"))

    def offer(chart: F.Column) -> F.Column:
        points = expected(chart["value"], chart["effect"])
        gain = F.when(F.col("counted") < k, points).otherwise(F.greatest(points - F.col("least"), F.lit(0.0)))
        return F.struct((-gain).alias("loss"), (-points).alias("minus_points"), chart["chart_id"].alias("chart_id"))

    unplayed = F.filter("charts", lambda c: ~F.array_contains("played", c["chart_id"]))
    offers = F.slice(F.array_sort(F.transform(unplayed, offer)), 1, n)
    result = (rows.select(*SCOPE, "song_points", F.posexplode(offers).alias("pos", "o"))
              .select(*SCOPE, (F.col("pos") + 1).alias("place"), "o.chart_id",
                      F.abs("o.minus_points").alias("expected_points"),
                      F.abs("o.loss").alias("expected_gain"), "song_points"))
    return write_snapshot(spark, result, "recommendations", f"{out}/recommendations")
