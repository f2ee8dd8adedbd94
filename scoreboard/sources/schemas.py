"""Declared schemas of the tournament tables.

Sources are always read with these schemas instead of inferring them: schema
inference costs a pass over the data and breaks on seasons where nothing was
played (an all-NULL ``topScore`` infers as a string).
"""

from pyspark.sql import types as T

# One submission as the tournament site exports it (camelCase field names).
SCORE = T.StructType([
    T.StructField("dateAdded", T.StringType()),
    T.StructField("clearType", T.LongType()),
    T.StructField("fantasticPlus", T.LongType()),
    T.StructField("ex", T.LongType()),
    T.StructField("points", T.LongType()),
])

# One chart entry of an export document.
CHART_ENTRY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("points", T.LongType()),
    T.StructField("playstyle", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("subtitle", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("pack", T.StringType()),
    T.StructField("stepartist", T.StringType()),
    T.StructField("techDescription", T.StringType()),
    T.StructField("difficulty", T.StringType()),
    T.StructField("meter", T.LongType()),
    T.StructField("minBpm", T.DoubleType()),
    T.StructField("maxBpm", T.DoubleType()),
    T.StructField("isNoCmod", T.BooleanType()),
    T.StructField("topScore", SCORE),
    T.StructField("scores", T.ArrayType(SCORE)),
])

# A raw export document as the site writes it (multi-line JSON).
EXPORT_DOCUMENT = T.StructType([
    T.StructField("charts", T.ArrayType(CHART_ENTRY)),
])

SCORE_EXPORTS = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("tournament_year", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("charts", T.ArrayType(CHART_ENTRY)),
])

SEASONS = T.StructType([
    T.StructField("tournament_year", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("opens_on", T.DateType()),
    T.StructField("cutoff_date", T.DateType()),
])

CHART_CATALOG = T.StructType([
    T.StructField("tournament_year", T.StringType()),
    T.StructField("chart_id", T.LongType()),
    T.StructField("points", T.LongType()),
    T.StructField("playstyle", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("subtitle", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("pack", T.StringType()),
    T.StructField("step_artist", T.StringType()),
    T.StructField("tech_description", T.StringType()),
    T.StructField("difficulty", T.StringType()),
    T.StructField("level", T.LongType()),
    T.StructField("min_bpm", T.DoubleType()),
    T.StructField("max_bpm", T.DoubleType()),
    T.StructField("is_no_cmod", T.BooleanType()),
    T.StructField("published_at", T.TimestampType()),
])

PLAYERS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("handle", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("joined_at", T.TimestampType()),
    T.StructField("is_venue_account", T.BooleanType()),
])

SCORE_FEED = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("tournament_year", T.StringType()),
    T.StructField("chart_id", T.LongType()),
    T.StructField("date_added", T.StringType()),
    T.StructField("clear_type", T.LongType()),
    T.StructField("fantastic_plus", T.LongType()),
    T.StructField("ex", T.LongType()),
    T.StructField("points", T.LongType()),
    T.StructField("client", T.StringType()),
    T.StructField("note", T.StringType()),
])

STAT_CLAIMS = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("tournament_year", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("claimed_value", T.DoubleType()),
    T.StructField("claimed_at", T.TimestampType()),
])

TABLES = {
    "score_exports": SCORE_EXPORTS,
    "seasons": SEASONS,
    "chart_catalog": CHART_CATALOG,
    "players": PLAYERS,
    "score_feed": SCORE_FEED,
    "stat_claims": STAT_CLAIMS,
}

# Flat submission columns shared by scores, best scores and feed submissions.
FLAT_SCORE_COLUMNS = ["chart_id", "date_added", "clear_type", "fantastic_plus",
                      "ex", "points", "score_date"]
