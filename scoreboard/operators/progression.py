"""Song points over time: per-chart running bests, top-k summed per date.

Song points on a date ``d`` are the sum of the ``k`` largest per-chart maxima
among submissions dated up to ``d``.  It is not a running sum: a better score
replaces the chart's earlier one and can push another chart out of the top k.

``progression`` evaluates every play date of every scope in one plan:

1. Spark reduces the submissions to the best points per chart and day
   (partially aggregated: any volume of submissions becomes at most
   charts x days rows per scope), deals them out by scope and sorts each
   partition by scope and day;
2. one pass over each sorted partition keeps the scope's current top ``k``
   charts and their sum.  That is all it has to remember: running bests only
   grow, so a chart outside the top ``k`` returns only with a better score of
   its own.  Scopes share a pass, as starting one for each of many small
   scopes would take longer than the work itself.

The order used everywhere is points descending with NULL last, then the
smaller chart id; a chart whose points are all NULL has a NULL value and a
date whose top ``k`` holds no value has NULL song points.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from scoreboard.operators.metrics import points_order, top_k

SCOPE = ["player_id", "tournament_year"]
# Stand for a missing value in the sweep: points below all others, a chart id after all others.
NO_POINTS, NO_CHART = -2**63, 2**63 - 1


def best_points_as_of(scores: DataFrame, as_of: str, by: list[str] = SCOPE) -> DataFrame:
    """Most points per chart among submissions dated up to ``as_of``."""
    return (scores.where(F.col("score_date") <= F.lit(as_of).cast("date"))
            .groupBy(*by, "chart_id").agg(F.max("points").alias("points")))


def song_points_as_of(scores: DataFrame, as_of: str, by: list[str] = SCOPE,
                      k: int = 75) -> DataFrame:
    """Song points on ``as_of``: top-``k`` sum of the per-chart maxima."""
    best = best_points_as_of(scores, as_of, by)
    top = top_k(best, by, points_order(), k)
    return top.groupBy(*by).agg(F.sum("points").alias("song_points"))


def play_dates(scores: DataFrame, by: list[str] = SCOPE) -> DataFrame:
    """Distinct play dates per scope, undated scores forming one NULL date."""
    return scores.select(*by, "score_date").distinct()


def daily_chart_best(scores: DataFrame, by: list[str] = SCOPE) -> DataFrame:
    """Best points per (scope, chart, play day); dated submissions only."""
    return (scores.where(F.col("score_date").isNotNull())
            .groupBy(*by, "chart_id", F.col("score_date").alias("day"))
            .agg(F.max("points").alias("points")))


class _TopCharts:
    """The ``k`` best charts of one scope while its daily bests come in by day."""

    def __init__(self, k: int):
        self.k, self.order, self.held, self.total = k, [], {}, 0
        self.entered, self.left = set(), set()

    def add(self, chart: int, points: int) -> None:
        rank, old = (-points, chart), self.held.get(chart)
        if old is not None:
            if rank >= old:
                return
            del self.order[bisect_left(self.order, old)]
            self._count(old, -1)
        else:
            if len(self.order) == self.k:
                if rank > self.order[-1]:
                    return
                last = self.order.pop()
                del self.held[last[1]]
                self._count(last, -1)
                self._move(last[1], self.entered, self.left)
            self._move(chart, self.left, self.entered)
        insort(self.order, rank)
        self.held[chart] = rank
        self._count(rank, 1)

    def _count(self, rank: tuple[int, int], sign: int) -> None:
        if rank[0] != -NO_POINTS:
            self.total -= sign * rank[0]

    @staticmethod
    def _move(chart: int, back: set[int], to: set[int]) -> None:
        """A chart that leaves and returns on one day, or the reverse, has not moved."""
        if chart in back:
            back.remove(chart)
        else:
            to.add(chart)

    def end_day(self) -> tuple[int | None, int]:
        """Song points (None without any value) and the charts that entered since the last day."""
        entered = len(self.entered)
        self.entered, self.left = set(), set()
        return (self.total if self.order[0][0] != -NO_POINTS else None), entered


def _sweep(by: list[str], k: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([*map(pa.array, zip(*rows), schema.types)], schema=schema)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scope = day = top = None
        for batch in batches:
            keys = [batch.column(c) for c in by]
            codes = np.array([c.dictionary_encode("encode").indices.to_numpy() for c in keys])
            starts = [0, *(np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(axis=0)) + 1).tolist()]
            days, charts, points = (batch.column(c).to_numpy().tolist() for c in ("dn", "chart_id", "points"))
            done = []
            for start, end in zip(starts, [*starts[1:], len(days)]):
                found = tuple(c[start].as_py() for c in keys)
                if top is None or found != scope:
                    if top is not None:
                        done.append((*scope, day, None, *top.end_day()))
                    scope, day, top = found, days[start], _TopCharts(k)
                for i in range(start, end):
                    if days[i] != day:
                        done.append((*scope, day, days[i], *top.end_day()))
                        day = days[i]
                    top.add(charts[i], points[i])
            if done:
                yield table(done)
        if top is not None:
            yield table([(*scope, day, None, *top.end_day())])
    return sweep


def progression(scores: DataFrame, by: list[str] = SCOPE, k: int = 75,
                members: bool = False) -> DataFrame:
    """Song points after each play date of each scope.

    Returns ``(*by, day, next_day, running_sp, entered)``, where ``next_day``
    is the scope's next play date (NULL on its last); with ``members=True``,
    ``entered`` counts the charts in the day's top ``k`` set that were not in
    it on the previous play date (otherwise it is 0).
    """
    rows = daily_chart_best(scores, by).select(
        *by, F.datediff("day", F.lit("1970-01-01")).alias("dn"),
        F.coalesce(F.col("chart_id").cast("long"), F.lit(NO_CHART)).alias("chart_id"),
        F.coalesce(F.col("points").cast("long"), F.lit(NO_POINTS)).alias("points"))
    # An explicit partitioning keeps the sweep spread over all tasks: the
    # reduced input is small, and AQE would otherwise coalesce it into a few
    # partitions.
    parts = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, *by).sortWithinPartitions(*by, "dn")
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields if f.name in by] + [
        T.StructField("dn", T.IntegerType()), T.StructField("next_dn", T.IntegerType()),
        T.StructField("running_sp", T.LongType()), T.StructField("entered", T.LongType())])
    out = rows.mapInArrow(_sweep(by, k, to_arrow_schema(schema)), schema)
    epoch = F.lit("1970-01-01").cast("date")
    return out.select(*by, F.date_add(epoch, "dn").alias("day"), F.date_add(epoch, "next_dn").alias("next_day"),
                      "running_sp", (F.col("entered") if members else F.lit(0).cast("long")).alias("entered"))


def song_points_progression(scores: DataFrame, by: list[str] = SCOPE, k: int = 75) -> DataFrame:
    """Song points after each play date: ``(*by, date_played, running_sp)``."""
    out = progression(scores, by, k)
    return out.select(*by, F.col("day").alias("date_played"), "running_sp")


def progression_overlay(prog: DataFrame, by: list[str] = SCOPE) -> DataFrame:
    """Put progressions on a common axis: days since the scope's first play
    date and the fraction of its span (NULL for a one-day span)."""
    span = prog.groupBy(*by).agg(F.min("date_played").alias("_first"),
                                 F.max("date_played").alias("_last"))
    out = prog.join(span, by)
    offset = F.datediff("date_played", "_first")
    width = F.datediff("_last", "_first")
    return out.select(*by, "date_played", "running_sp", offset.alias("day_offset"),
                      F.when(width > 0, offset / width).alias("season_fraction"))


def sp_gain_days(scores: DataFrame, by: list[str] = SCOPE, k: int = 75) -> DataFrame:
    """Per play date: how much song points rose (NULL counted as 0) and how
    many charts entered the top ``k`` set since the previous play date.  The
    window holds one scope's play dates, bounded by the season's length."""
    out = progression(scores, by, k, members=True)
    w = Window.partitionBy(*by).orderBy("day")
    sp = F.coalesce(F.col("running_sp"), F.lit(0))
    gain = sp - F.coalesce(F.lag(sp).over(w), F.lit(0))
    return out.select(*by, F.col("day").alias("date_played"), gain.cast("long").alias("gain"),
                      "entered")
