"""Reading the live submission log as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.functions.columns import ex_percent, score_date
from scoreboard.sources.schemas import SCORE_FEED


def read_feed_stream(spark: SparkSession, feed_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The log folder as a stream of Parquet files with the declared schema.

    ``file_glob`` selects the log's files inside the folder (for instance
    when the folder also holds other tables); ``max_files_per_trigger``
    bounds the size of one micro-batch.
    """
    reader = spark.readStream.schema(SCORE_FEED)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def normalise(df: DataFrame) -> DataFrame:
    """EX as a percentage (raw hundredths kept as ``ex_raw``) and the play date."""
    return (df.withColumn("ex_raw", F.col("ex"))
            .withColumn("ex", ex_percent("ex_raw"))
            .withColumn("score_date", score_date("date_added")))


def apply_stream_cutoff(df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Season cutoff as a stream-static join with the (small) seasons table."""
    ends = F.broadcast(seasons.select("tournament_year", "cutoff_date"))
    return (df.join(ends, "tournament_year", "left")
            .where(F.col("cutoff_date").isNull() | (F.col("score_date") <= F.col("cutoff_date")))
            .drop("cutoff_date"))
