"""The flat inputs most jobs start from, built once per job from a folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.operators.catalog import catalog_current
from scoreboard.operators.cutoff import apply_cutoff
from scoreboard.sources import exports as ex
from scoreboard.sources.feed import feed_scores
from scoreboard.sources.tables import Tables

SCORE_COLUMNS = ["player_id", "tournament_year", "chart_id", "date_added",
                 "clear_type", "fantastic_plus", "ex", "points", "score_date"]


class SeasonInputs:
    """Flat scores, best scores and feed submissions of one data folder.

    Export seasons come from each player-season's latest export; the live
    season comes from the feed, one row per event.  ``cutoff=True`` keeps
    only rows that count for their season.  With ``export_years``, exports of
    other seasons are skipped where they are read.
    """

    def __init__(self, spark: SparkSession, base_dir: str, export_years: list[str] | None = None):
        self.spark = spark
        self.tables = Tables(spark, base_dir)
        self.export_years = export_years

    @cached_property
    def exports(self) -> DataFrame:
        exports = self.tables.score_exports
        return exports if self.export_years is None else exports.where(F.col("tournament_year").isin(self.export_years))

    @cached_property
    def latest(self) -> DataFrame:
        return ex.latest_exports(self.exports)

    @cached_property
    def seasons(self) -> DataFrame:
        return self.tables.seasons

    def cut(self, df: DataFrame, cutoff: bool = True) -> DataFrame:
        return apply_cutoff(df, self.seasons) if cutoff else df

    def scores(self, entry_cols: dict[str, str] | None = None, cutoff: bool = True,
               keep_raw_ex: bool = False, with_position: bool = False) -> DataFrame:
        return self.cut(ex.export_scores(self.exports, entry_cols, keep_raw_ex,
                                          with_position),
                        cutoff)

    def best(self, entry_cols: dict[str, str] | None = None, cutoff: bool = True,
             keep_raw_ex: bool = False) -> DataFrame:
        return self.cut(ex.export_best_scores(self.exports, entry_cols, keep_raw_ex),
                        cutoff)

    def figures(self, figure: Callable[..., DataFrame], *rows: str, **options) -> DataFrame:
        """``figure`` per player-season, from its latest export's counting
        ``scores``, ``best`` scores or both.

        The figure is worked out for every export, and those of superseded
        exports are dropped afterwards.  Documents are thus unpacked where they
        are read; only finished figures are joined, whatever their number.
        """
        exports, flatten = self.exports, {"scores": ex.export_scores, "best": ex.export_best_scores}
        tables = [self.cut(flatten[r](exports, latest_only=False)) for r in rows]
        return (figure(*tables, by=[*ex.SCOPE, "export_id"], **options)
                .join(ex.latest_export_ids(exports).select("export_id"), "export_id", "left_semi")
                .drop("export_id"))

    def feed(self, cutoff: bool = True, keep_raw_ex: bool = False) -> DataFrame:
        df = feed_scores(self.tables.score_feed)
        if not keep_raw_ex:
            df = df.drop("ex_raw")
        return self.cut(df, cutoff)

    def unified(self, cutoff: bool = True, keep_raw_ex: bool = False,
                with_source: bool = False) -> DataFrame:
        """Export scores plus feed submissions in one flat table."""
        cols = SCORE_COLUMNS + (["ex_raw"] if keep_raw_ex else [])
        exp = self.scores(cutoff=cutoff, keep_raw_ex=keep_raw_ex).select(*cols)
        fd = self.feed(cutoff=cutoff, keep_raw_ex=keep_raw_ex).select(*cols)
        if with_source:
            exp = exp.withColumn("source", F.lit("export"))
            fd = fd.withColumn("source", F.lit("feed"))
        return exp.unionByName(fd)

    @cached_property
    def catalog(self) -> DataFrame:
        """The chart version in effect per (season, chart)."""
        return catalog_current(self.tables.chart_catalog, with_versions=False)
