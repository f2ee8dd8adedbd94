"""Season headline metrics per scope (by default player and season).

Every metric is a grouped aggregate, so partial aggregation combines a hot
player-season (e.g. a venue cabinet account) map-side before the shuffle.
Top-k sums use a filtered ``row_number``, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: each map task ships at most
``k`` rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = ["player_id", "tournament_year"]


def max_ex(scores: DataFrame, by: list[str] = SCOPE) -> DataFrame:
    return scores.groupBy(*by).agg(F.max("ex").alias("max_ex"))


def total_points(best: DataFrame, by: list[str] = SCOPE) -> DataFrame:
    return best.groupBy(*by).agg(F.sum("points").alias("total_points"))


def fa_plus_steps(scores: DataFrame, by: list[str] = SCOPE) -> DataFrame:
    return scores.groupBy(*by).agg(F.sum("fantastic_plus").alias("fa_plus_steps"))


def submission_count(scores: DataFrame, by: list[str] = SCOPE) -> DataFrame:
    return scores.groupBy(*by).agg(F.count(F.lit(1)).alias("submission_count"))


def session_count(scores: DataFrame, by: list[str] = SCOPE) -> DataFrame:
    """Distinct play dates; an undated score counts as one more session."""
    return (scores.select(*by, "score_date").distinct()
            .groupBy(*by).agg(F.count(F.lit(1)).alias("session_count")))


def points_order(value: str = "points", tiebreak: str = "chart_id") -> list[Column]:
    """Most points first (NULL last), then the smaller chart id."""
    return [F.col(value).desc_nulls_last(), F.col(tiebreak).asc_nulls_last()]


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int,
          rank_col: str = "_rn", ties: bool = False) -> DataFrame:
    """The first ``k`` rows per group in ``order`` (``rank`` keeps ties)."""
    fn = F.rank() if ties else F.row_number()
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)


def song_points(best: DataFrame, by: list[str] = SCOPE, k: int = 75,
                value: str = "points", name: str = "song_points") -> DataFrame:
    """Sum of the ``k`` largest values per group (all when fewer; NULLs
    rank last and add nothing; NULL when no value is non-NULL)."""
    top = top_k(best, by, points_order(value), k)
    return top.groupBy(*by).agg(F.sum(value).alias(name))


def score_metrics(scores: DataFrame, by: list[str] = SCOPE) -> DataFrame:
    """The submission-based headline figures in one aggregate."""
    undated = F.max(F.when(F.col("score_date").isNull(), 1).otherwise(0))
    return scores.groupBy(*by).agg(
        F.max("ex").alias("max_ex"),
        (F.count_distinct("score_date") + undated).alias("session_count"),
        F.sum("fantastic_plus").alias("fa_plus_steps"),
        F.count(F.lit(1)).alias("submission_count"))


def best_metrics(best: DataFrame, by: list[str] = SCOPE, k: int = 75) -> DataFrame:
    """The best-score headline figures: total and song points."""
    return total_points(best, by).join(song_points(best, by, k), by, "full")


def season_report(scores: DataFrame, best: DataFrame, by: list[str] = SCOPE,
                  k: int = 75) -> DataFrame:
    """All six headline figures per scope with any score or best score."""
    out = score_metrics(scores, by).join(best_metrics(best, by, k), by, "full")
    return out.select(*by, "max_ex", "total_points", "song_points",
                      "session_count", "fa_plus_steps", "submission_count")


def season_delta(metrics: DataFrame, participants: DataFrame, base: str,
                 target: str, measures: list[str], key: str = "player_id",
                 season_col: str = "tournament_year") -> DataFrame:
    """Later minus earlier season per participant and metric, with growth.

    ``metrics`` holds one row per (key, season) with the measure columns;
    ``participants`` lists every key that took part in either season, so
    a season without data gives NULL values rather than no row.
    """
    long = metrics.where(F.col(season_col).isin(base, target)).unpivot(
        [key, season_col], measures, "metric", "value")
    pivot = long.groupBy(key, "metric").agg(
        F.max(F.when(F.col(season_col) == base, F.col("value"))).alias("base_value"),
        F.max(F.when(F.col(season_col) == target, F.col("value"))).alias("target_value"))
    names = (participants.select(key).distinct()
             .select(key, F.explode(F.array(*[F.lit(m) for m in measures])).alias("metric")))
    out = names.join(pivot, [key, "metric"], "left")
    diff = F.col("target_value") - F.col("base_value")
    growth = F.when(F.col("base_value") != 0, diff / F.col("base_value"))
    return out.select(key, "metric", "base_value", "target_value",
                      diff.alias("difference"), growth.cast("double").alias("growth"))
