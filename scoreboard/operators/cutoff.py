"""Season cutoffs: only scores dated on or before a season's end count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def season_ends(seasons: DataFrame) -> DataFrame:
    """``(tournament_year, cutoff_date)``, broadcast.

    The seasons table holds one row per tournament year, so its size is
    bounded by the number of years, never by the data.
    """
    return F.broadcast(seasons.select("tournament_year", "cutoff_date"))


def apply_cutoff(df: DataFrame, seasons: DataFrame, date_col: str = "score_date") -> DataFrame:
    """Keep rows dated on or before their season's inclusive cutoff.

    A season without a cutoff, or missing from ``seasons``, keeps every row,
    undated ones included; a season with a cutoff drops undated rows.
    """
    ends = season_ends(seasons)
    return (df.join(ends, "tournament_year", "left")
            .where(F.col("cutoff_date").isNull() | (F.col(date_col) <= F.col("cutoff_date")))
            .drop("cutoff_date"))
