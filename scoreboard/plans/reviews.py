"""Reviews for the organisers of the live season: implausible scores and charts with the wrong value."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.operators.effects import joint_effects
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.session import run_folder

CHART = ["tournament_year", "chart_id"]
#: Logarithm of the EX, in hundredths, that a score misses; full marks still count as missing a tenth of a point.
MISSED = "ln(10010 - ex_raw)"


def implausible_scores(spark: SparkSession, base_dir: str, at_least: float = 10.0) -> DataFrame:
    """Live scores that miss ``at_least`` times less than their player usually does on such a chart.

    What a score misses is explained by its player and its chart, in a fit that odd scores hardly
    sway.  Scores after the cutoff count as well; those with an EX outside 0 to 100 are ignored.
    """
    scores = SeasonInputs(spark, base_dir).feed(cutoff=False, keep_raw_ex=True).where("ex_raw between 0 and 10000")
    scores = scores.select("event_id", "tournament_year", "player_id", "chart_id", "ex", F.expr(MISSED).alias("missed"))
    players, charts = joint_effects(scores, "tournament_year", "player_id", "chart_id", "missed", bend=0.5)
    usual = F.col("middle") + F.col("player_effect") + F.col("item_effect")
    rated = scores.join(charts, CHART).join(players, ["tournament_year", "player_id"])
    return (rated.withColumn("ratio", F.exp(usual - F.col("missed"))).where(F.col("ratio") >= at_least)
            .select("event_id", "tournament_year", "player_id", "chart_id", "ex", "ratio"))


def fair_values(charts: DataFrame, difficulty: str, value: str) -> DataFrame:
    """Add ``fair_value``: the never falling function of ``difficulty`` closest to ``value``, per season.

    There is one fit for each season; the loop runs over seasons, not charts.
    """
    seasons = [row[0] for row in charts.select("tournament_year").distinct().collect()]
    fit = IsotonicRegression(featuresCol=difficulty, labelCol=value, predictionCol="fair_value")
    parts = [fit.fit(one).transform(one) for one in (charts.where(F.col("tournament_year") == season) for season in seasons)]
    return reduce(DataFrame.unionByName, parts) if parts else charts.withColumn("fair_value", F.lit(None).cast("double"))


def chart_value_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each live chart's point value next to what its difficulty among all charts would make fair.

    The difficulty is the EX that an average player misses on the chart: every player's best score
    there is explained by the player and the chart, so a chart that only strong players try does not
    look easy.
    """
    inputs = SeasonInputs(spark, base_dir)
    scores = inputs.feed(cutoff=False, keep_raw_ex=True).where("ex_raw between 0 and 10000")
    bests = scores.groupBy(*CHART, "player_id").agg(F.max("ex_raw").alias("ex_raw")).withColumn("missed", F.expr(MISSED))
    _, charts = joint_effects(bests, "tournament_year", "player_id", "chart_id", "missed")
    rated = (charts.join(bests.groupBy(*CHART).agg(F.count("*").alias("players")), CHART)
             .join(inputs.catalog.select(*CHART, "points"), CHART)
             .select(*CHART, "points", "players", (F.exp(F.col("middle") + F.col("item_effect")) / 100).alias("difficulty")))
    # Stored, so that the values are fitted to the very difficulties that are returned.
    path = f"{run_folder(spark, 'chart_value_review')}/rated"
    rated.write.parquet(path)
    return fair_values(spark.read.schema(rated.schema).parquet(path), "difficulty", "points")
