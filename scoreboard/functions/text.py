"""Unicode text keys.

Spark has no Unicode normalisation function, so the normaliser is a small
Arrow-batched pandas UDF: it sees a column batch at a time and does nothing
but the per-value string work; grouping and joining on the keys stays in
Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _nfc_strip(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip()


def _fold(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().casefold()


@F.pandas_udf(StringType())
def nfc_trim(s: pd.Series) -> pd.Series:
    """NFC form with surrounding white space removed."""
    return s.map(_nfc_strip, na_action="ignore")


@F.pandas_udf(StringType())
def fold_key(s: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, then full case folding:
    case, surrounding spaces and composed versus decomposed accents stop
    mattering; inner spaces still do."""
    return s.map(_fold, na_action="ignore")


def song_key(title: str | Column, artist: str | Column, difficulty: str | Column) -> Column:
    """Title, artist and difficulty, each folded, joined with a tab (NULL
    when any part is NULL).  Identifies a song across seasons, where chart
    ids are reused and renumbered."""
    return F.concat(fold_key(title), F.lit("\t"), fold_key(artist), F.lit("\t"),
                    fold_key(difficulty))
