"""Data-quality checks and reconciliation of claimed against computed figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLAIM_KEY = ["player_id", "tournament_year", "metric"]


def current_claims(claims: DataFrame) -> DataFrame:
    """The claim in force per (player, season, metric): latest ``claimed_at``,
    then the larger ``claim_id``; ``revisions`` counts the triple's rows."""
    out = claims.groupBy(*CLAIM_KEY).agg(
        F.max_by(F.struct("claim_id", "claimed_value", "claimed_at"),
                 F.struct("claimed_at", "claim_id")).alias("c"),
        F.count(F.lit(1)).alias("revisions"))
    return out.select(*CLAIM_KEY, "c.claim_id", "c.claimed_value", "c.claimed_at", "revisions")


def check_expectations(claims: DataFrame, actual: DataFrame, measures: list[str],
                       tolerance: float = 1e-9) -> DataFrame:
    """Compare each claim with the computed metric of the same name.

    ``actual`` has one row per (player, season) and a column per metric; it
    is unpivoted and left-joined to the claims, so a claim about a season
    without data gets a NULL actual and fails.
    """
    long = actual.select("player_id", "tournament_year",
                         *[F.col(c).cast("double").alias(c) for c in measures]
                         ).unpivot(["player_id", "tournament_year"], measures, "metric", "actual")
    out = claims.join(long, CLAIM_KEY, "left")
    passed = (F.col("actual").isNotNull() & F.col("claimed_value").isNotNull()
              & (F.abs(F.col("claimed_value") - F.col("actual")) <= tolerance))
    return out.select(*CLAIM_KEY, F.col("claimed_value").alias("expected"), "actual",
                      F.coalesce(passed, F.lit(False)).alias("passed"))
