"""An open dataset of all seasons' scores, without anything that names a player."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.functions.columns import ex_percent
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.storage import write_snapshot

#: A country is named only if every season has at least so many players from it.
LEAST_PLAYERS = 10
SECRET_VARIABLE = "SCOREBOARD_SECRET"


def person_code(player_id: str, secret: str) -> Column:
    """HMAC-SHA256 of the player id: the same for a player in all rows, and of no use without the secret."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ mask for b in key)) for mask in (0x36, 0x5C))
    message = F.col(player_id).cast("string").cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def publish_open_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Write every counting score with a code for its player, partitioned by season.

    Account ids, handles, notes and exact times are left out; a date becomes its week's Monday. With the
    same ``secret`` (or environment variable SCOREBOARD_SECRET) a later run gives the same codes.
    Without one, each run makes its own and forgets it. The secret is not written.
    """
    i = SeasonInputs(spark, base_dir)
    people = i.tables.players.select("player_id", "country")
    scores = i.unified(keep_raw_ex=True).join(people, "player_id", "left")
    seasons = scores.where("country is not null").select("country", "tournament_year", "player_id").distinct().groupBy("country", "tournament_year").count()
    named = seasons.groupBy("country").agg(F.min("count").alias("fewest")).where(F.col("fewest") >= LEAST_PLAYERS)
    rows = scores.join(F.broadcast(named), "country", "left")  # at most one row for each country
    code = person_code("player_id", secret or os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32))
    rows = rows.select(
        code.alias("person"), F.when(F.col("fewest").isNotNull(), F.col("country")).alias("country"), "tournament_year", "chart_id",
        F.date_trunc("week", "score_date").cast("date").alias("week"), "clear_type", "fantastic_plus", ex_percent("ex_raw").alias("ex"), "points")
    return write_snapshot(spark, rows, "open_scores", out_dir, partition_by=["tournament_year"])
