"""The live submission log of the running season, as a batch table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.functions.columns import ex_percent, score_date

FEED_VALUE_COLUMNS = ["player_id", "tournament_year", "chart_id", "date_added",
                      "clear_type", "fantastic_plus", "ex", "points", "client",
                      "note"]


def feed_submissions(feed: DataFrame, columns: list[str] | None = None,
                     with_deliveries: bool = False) -> DataFrame:
    """One row per distinct ``event_id``: its first delivery, and with
    ``with_deliveries`` how often the event was delivered.

    Deliveries of one event differ only in ``received_at``, so the earliest
    delivery is picked with ``min_by`` in a partially aggregated group-by:
    a hot event with many redeliveries is combined map-side before the
    shuffle.  ``ex`` stays in hundredths here.
    """
    columns = columns or [c for c in FEED_VALUE_COLUMNS if c in feed.columns]
    picked = (feed.groupBy("event_id")
              .agg(F.min("received_at").alias("received_at"),
                   F.min_by(F.struct(*columns), "received_at").alias("v"),
                   F.count(F.lit(1)).alias("deliveries")))
    return picked.select("event_id", "received_at", "v.*",
                         *(["deliveries"] if with_deliveries else []))


def feed_scores(feed: DataFrame) -> DataFrame:
    """Feed submissions in the flat score shape: EX as a percentage and the
    play date derived from ``date_added``."""
    subs = feed_submissions(feed, ["player_id", "tournament_year", "chart_id",
                                   "date_added", "clear_type", "fantastic_plus",
                                   "ex", "points"])
    return (subs.withColumnRenamed("ex", "ex_raw")
            .withColumn("ex", ex_percent("ex_raw"))
            .withColumn("score_date", score_date("date_added")))
