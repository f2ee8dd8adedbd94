"""Where the players of a running season will end, as far as its log tells by now."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.operators.metrics import top_k
from scoreboard.operators.ranking import strict_position
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.sql_inputs import with_inputs
from scoreboard.plans.storage import write_snapshot
from scoreboard.session import run_folder

SCOPE = ["player_id", "tournament_year"]
FEATURES = ["charts", "counted", "days", "idle"]


def _moment(at: dt.datetime) -> F.Column:
    return F.lit(at.isoformat()).cast("timestamp")


def record_by(scores: DataFrame, at: dt.datetime, opened: dt.datetime, k: int) -> DataFrame:
    """Each player's song points and habits, from the scores received before ``at``.

    Times are shares of the season so far, so that records of different days can be compared.
    """
    known = scores.where(F.col("received_at") < _moment(at))
    bests = known.groupBy(*SCOPE, "chart_id").agg(F.max("points").alias("points"))
    points = top_k(bests, SCOPE, [F.col("points").desc(), F.col("chart_id")], k).groupBy(*SCOPE).agg(
        F.sum("points").alias("song_points"), (F.count("*") / k).alias("counted"))
    seconds = _moment(at).cast("double") - F.max("received_at").cast("double")
    # A player's distinct days and charts are bounded by the season.
    habits = known.groupBy(*SCOPE).agg(
        F.log(F.count_distinct("chart_id")).alias("charts"), F.log1p(F.count_distinct("score_date")).alias("days"),
        (seconds / (at - opened).total_seconds()).alias("idle"))
    return points.join(habits, SCOPE)


def final_standings_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None, season: str = "2025",
                             now: str = "2025-06-01T00:00:00+00:00", k: int = 75) -> DataFrame:
    """The song points each player of the running ``season`` will end it with, forecast at ``now``.

    The season is compared with itself: if two thirds of it are still to come, a model learns how
    points grew from a third of the time passed until now.  Players seldom slow down at once, and unlike
    earlier seasons the log shows the same people, charts and values.  Only what was received before
    ``now`` counts.  A season without a cutoff is taken to be half over.

    The table ``errors`` says how far the model is off for one player in four that it did not learn
    from, on play up to ``now``, next to expecting no gain.
    """
    out = (out_dir or run_folder(spark, "final_standings_forecast")).rstrip("/")
    inputs, today = SeasonInputs(spark, base_dir), dt.datetime.fromisoformat(now)
    dates = inputs.seasons.where(F.col("tournament_year") == season).select("opens_on", "cutoff_date").first()
    opened = dt.datetime.combine(dates["opens_on"], dt.time(), dt.timezone.utc)
    passed = today - opened
    whole = dt.datetime.combine(dates["cutoff_date"], dt.time(), dt.timezone.utc) + dt.timedelta(days=1) - opened if dates["cutoff_date"] else 2 * passed
    earlier = opened + passed * min(passed / whole, 1.0)

    scores = inputs.feed().where((F.col("tournament_year") == season) & F.col("points").isNotNull() & (F.col("received_at") < _moment(today)))
    scores = write_snapshot(spark, scores.select(*SCOPE, "chart_id", "points", "score_date", "received_at"), "scores", f"{out}/scores")
    current = write_snapshot(spark, record_by(scores, today, opened, k), "records", f"{out}/records")
    grown = current.select(*SCOPE, F.col("song_points").alias("later"))
    past = record_by(scores, earlier, opened, k).join(grown, SCOPE).where("song_points > 0").withColumn("growth", F.log(F.col("later") / F.col("song_points")))
    past = write_snapshot(spark, past.withColumn("tested", F.pmod(F.xxhash64(*SCOPE), F.lit(4)) == 0), "lessons", f"{out}/lessons")

    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LinearRegression(labelCol="growth", weightCol="song_points", predictionCol="expected", regParam=0.001)])
    forecast = F.col("song_points") * F.exp(F.greatest("expected", F.lit(0.0)))
    taught = past.where("NOT tested")
    if not taught.isEmpty():
        tested = model.fit(taught).transform(past.where("tested")).agg(
            F.count("*").alias("players"), F.avg(F.abs(forecast - F.col("later"))).alias("forecast_error"),
            F.avg(F.col("later") - F.col("song_points")).alias("no_gain_error"))
        write_snapshot(spark, tested, "errors", f"{out}/errors")
    expected = current.withColumn("expected", F.lit(0.0)) if past.isEmpty() else model.fit(past).transform(current)
    # Stored, so that positions compare the very numbers that are returned.
    forecasts = write_snapshot(spark, expected.select(*SCOPE, "song_points", forecast.alias("forecast")), "forecasts", f"{out}/forecasts")
    return strict_position(forecasts, ["tournament_year"], "forecast", name="forecast_position")


#: What the forecast is measured by: song points once the whole log is in.
FINAL_SONG_POINTS_SQL = with_inputs(
    "cb AS (SELECT player_id, chart_id, max(points) AS points FROM feed_scores WHERE points IS NOT NULL GROUP BY ALL)",
    "r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY points DESC) AS rn FROM cb)") + """
SELECT player_id, sum(points)::BIGINT AS song_points FROM r WHERE rn <= 75 GROUP BY ALL"""
