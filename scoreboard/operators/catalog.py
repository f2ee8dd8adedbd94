"""The chart dimension: versions in effect, stacking and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHART_KEY = ["tournament_year", "chart_id"]


def catalog_current(catalog: DataFrame, with_versions: bool = True) -> DataFrame:
    """The latest published version of each (season, chart).

    A republished chart has a later ``published_at``; rows that share key
    and ``published_at`` are copies.  ``max_by`` is partially aggregated,
    so a key with many copies is reduced before the shuffle.
    """
    value_cols = [c for c in catalog.columns if c not in CHART_KEY]
    agg = [F.max_by(F.struct(*value_cols), "published_at").alias("v")]
    if with_versions:
        agg.append(F.count(F.lit(1)).alias("versions"))
    out = catalog.groupBy(*CHART_KEY).agg(*agg)
    cols = [*CHART_KEY, "v.*"] + (["versions"] if with_versions else [])
    return out.select(*cols)


def stack_charts(current: DataFrame) -> DataFrame:
    """Season-tagged chart dimension with the columns the base table needs."""
    return current.select("chart_id", "title", "subtitle", "difficulty", "level",
                          "is_no_cmod", F.col("points").alias("point_value"),
                          "tournament_year")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring in more than one row, with their row counts.

    Keys with a NULL part are ignored.
    """
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
            .where(F.col("count") > 1))
