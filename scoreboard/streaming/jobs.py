"""Streaming jobs of the running season.

The jobs form two layers.  ``run_ingest_feed`` reads the raw log and keeps,
in keyed state, the first delivery of every event; it appends each event
once to a clean submissions table.  Every other job reads that clean table
as its stream, so redeliveries are resolved in one place, and keeps its
aggregates in Spark's checkpointed state store (update output mode).  A
``foreachBatch`` sink merges each micro-batch's changed rows into keyed
Parquet tables (``changelog``), and derived tables
(standings, reports) are recomputed for the keys the batch touched.  The
checkpoint folder makes a restart resume from the last committed batch.

Each ``run_*`` function starts the query and returns it; ``trigger_once``
(the default) processes everything available and stops, which is also how
the jobs are run in batch-style schedules.  The ``*_table`` readers return
the current content of the job's output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scoreboard.functions.columns import ex_percent, play_instant
from scoreboard.operators.metrics import song_points
from scoreboard.operators.ranking import strict_position
from scoreboard.streaming import changelog as cl
from scoreboard.streaming.source import apply_stream_cutoff, normalise, read_feed_stream

SCOPE = ["player_id", "tournament_year"]


INGEST_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("player_id", T.LongType()),
    T.StructField("tournament_year", T.StringType()), T.StructField("chart_id", T.LongType()),
    T.StructField("date_added", T.StringType()), T.StructField("score_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("clear_type", T.LongType()),
    T.StructField("fantastic_plus", T.LongType()), T.StructField("ex", T.DoubleType()),
    T.StructField("points", T.LongType()), T.StructField("known_chart", T.BooleanType()),
])


# Month partitions for play-time keyed change logs: a micro-batch touches few
# months, and a backfill writes a few files per season rather than one per day.
MONTH_FIELD = T.StructField("play_month", T.DateType())


def _month(date_col) -> F.Column:
    return F.trunc(date_col if isinstance(date_col, F.Column) else F.col(date_col), "month")


@dataclass
class StreamConfig:
    """Where a job reads the log and keeps its state and tables."""

    feed_dir: str
    out_dir: str
    file_glob: str | None = None
    max_files_per_trigger: int | None = None
    trigger_once: bool = True

    def path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"


def _events(spark: SparkSession, cfg: StreamConfig, table: str = "scores") -> DataFrame:
    """The clean submissions table as a stream: one row per event."""
    return (spark.readStream.schema(cl.with_batch(INGEST_SCHEMA)).parquet(cfg.path(table))
            .drop(cl.BATCH))


def _start(df: DataFrame, cfg: StreamConfig, name: str, batch_fn) -> StreamingQuery:
    writer = (df.writeStream.outputMode("update").foreachBatch(batch_fn)
              .option("checkpointLocation", cfg.path(f"_checkpoints/{name}")))
    writer = writer.trigger(availableNow=True) if cfg.trigger_once else writer.trigger(
        processingTime="1 minute")
    return writer.queryName(f"{name}_{abs(hash(cfg.out_dir)) % 10**8}").start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input."""
    query.awaitTermination()


# --- clean ingest of the log -------------------------------------------------

def _first_delivery(df: DataFrame) -> DataFrame:
    """Events that a micro-batch delivered, each with its earliest delivery so far.

    ``current_timestamp`` is fixed within a micro-batch and stored with its
    offsets, so it tells batches apart, replays included: ``is_new`` marks an
    event that no earlier batch held, ``is_earliest`` one whose earliest
    delivery came with this batch.
    """
    vals = ["player_id", "tournament_year", "chart_id", "date_added", "clear_type",
            "fantastic_plus", "ex", "points"]
    delivery = F.when(F.col("received_at").isNotNull(), F.struct("received_at", "_batch_time"))
    return df.withColumn("_batch_time", F.current_timestamp()).groupBy("event_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(F.struct(*vals), "received_at").alias("v"),
        F.min(delivery).alias("_earliest"), F.min("_batch_time").alias("_since"),
        F.max("_batch_time").alias("_now")).select(
        "event_id", "received_at", "v.*", (F.col("_since") == F.col("_now")).alias("is_new"),
        (F.col("_earliest._batch_time") == F.col("_now")).alias("is_earliest"))


QUARANTINE_SCHEMA = T.StructType([*INGEST_SCHEMA.fields, T.StructField("reason", T.StringType())])


def run_ingest_feed(spark: SparkSession, cfg: StreamConfig, catalog: DataFrame) -> StreamingQuery:
    """Append each event once to the season's scores table.

    An event is written by the micro-batch that first holds it, with its
    earliest delivery there; retries in later batches write nothing.  If a
    later batch brings a delivery received earlier, that one goes to a small
    side table, from which ``ingest_feed_table`` takes its time.
    Rows whose ``date_added`` does not parse, or whose chart is not in the
    catalog, also go to a quarantine table.
    """
    for name, schema in (("scores", INGEST_SCHEMA), ("quarantine", QUARANTINE_SCHEMA),
                         ("earlier_deliveries", INGEST_SCHEMA)):
        cl.create_table(spark, cfg.path(name), schema)
    raw = read_feed_stream(spark, cfg.feed_dir, cfg.file_glob, cfg.max_files_per_trigger)
    keys = catalog.select("tournament_year", "chart_id").distinct().withColumn("known_chart", F.lit(True))

    def batch(df: DataFrame, batch_id: int) -> None:
        events = (normalise(df).join(keys, ["tournament_year", "chart_id"], "left")
                  .withColumn("known_chart", F.coalesce("known_chart", F.lit(False)))
                  .select(*INGEST_SCHEMA.names, "is_new", "is_earliest")).persist()
        rows = events.where("is_new").select(*INGEST_SCHEMA.names)
        cl.append_once(spark, rows, cfg.path("scores"), batch_id, "event_id")
        bad = rows.where(F.col("score_date").isNull() | ~F.col("known_chart")).withColumn(
            "reason", F.when(F.col("score_date").isNull(), "unparsable date_added")
            .otherwise("unknown chart"))
        cl.append_once(spark, bad, cfg.path("quarantine"), batch_id, "event_id")
        earlier = events.where("is_earliest AND NOT is_new").select(*INGEST_SCHEMA.names)
        cl.append_once(spark, earlier, cfg.path("earlier_deliveries"), batch_id, "event_id")
        events.unpersist()

    return _start(_first_delivery(raw), cfg, "ingest_feed", batch)


def ingest_feed_table(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """One row per event with the time of its earliest delivery."""
    def stored(name: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(cl.with_batch(schema)).parquet(cfg.path(name)).drop(cl.BATCH)

    earlier = stored("earlier_deliveries", INGEST_SCHEMA).groupBy("event_id").agg(
        F.min("received_at").alias("_earlier"))
    return (stored("scores", INGEST_SCHEMA).join(earlier, "event_id", "left")
            .withColumn("received_at", F.coalesce("_earlier", "received_at"))
            .select(*INGEST_SCHEMA.names))


# --- best score per player and chart (upsert) --------------------------------

BEST_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()), T.StructField("tournament_year", T.StringType()),
    T.StructField("chart_id", T.LongType()), T.StructField("event_id", T.LongType()),
    T.StructField("date_added", T.StringType()), T.StructField("score_date", T.DateType()),
    T.StructField("clear_type", T.LongType()), T.StructField("fantastic_plus", T.LongType()),
    T.StructField("ex", T.DoubleType()), T.StructField("points", T.LongType()),
])


def best_order() -> F.Column:
    """Best first: most points, then higher EX (NULL lowest), then the
    earlier ``date_added`` (NULL last), then the smaller event id."""
    return F.struct(-F.col("points"), F.col("ex").isNull(), -F.col("ex"),
                    F.col("date_added").isNull(), F.col("date_added"), F.col("event_id"))


def run_best_score_upsert(spark: SparkSession, cfg: StreamConfig, seasons: DataFrame) -> StreamingQuery:
    """Keep each player's best counting submission per chart, merging every
    better submission into the best-score table whenever it arrives."""
    ev = apply_stream_cutoff(_events(spark, cfg), seasons).where(F.col("points").isNotNull())
    vals = ["event_id", "date_added", "score_date", "clear_type", "fantastic_plus", "ex", "points"]
    best = ev.groupBy(*SCOPE, "chart_id").agg(F.min_by(F.struct(*vals), best_order()).alias("b"))
    best = best.select(*SCOPE, "chart_id", "b.*")

    def batch(df: DataFrame, batch_id: int) -> None:
        cl.merge_batch(spark, df.select(*BEST_SCHEMA.names), cfg.path("best_scores"), batch_id,
                       [*SCOPE, "chart_id"], ["tournament_year"])

    return _start(best, cfg, "best_score_upsert", batch)


def best_score_table(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    return cl.read_current(spark, cfg.path("best_scores"), BEST_SCHEMA, [*SCOPE, "chart_id"])


# --- live standings ----------------------------------------------------------

CHART_BEST_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()), T.StructField("tournament_year", T.StringType()),
    T.StructField("chart_id", T.LongType()), T.StructField("points", T.LongType()),
])
STANDINGS_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()), T.StructField("tournament_year", T.StringType()),
    T.StructField("song_points", T.LongType()), T.StructField("charts_played", T.LongType()),
    T.StructField("position", T.LongType()),
])


def run_live_leaderboard(spark: SparkSession, cfg: StreamConfig, seasons: DataFrame,
                         k: int = 75) -> StreamingQuery:
    """Live song-points standings of every player.

    State keeps each player's best points per chart.  Each micro-batch
    merges the changed chart bests, recomputes song points only for the
    players it touched, and publishes the full standings (positions can
    move for everyone) as a new version.
    """
    ev = apply_stream_cutoff(_events(spark, cfg), seasons).where(F.col("points").isNotNull())
    chart_best = ev.groupBy(*SCOPE, "chart_id").agg(F.max("points").alias("points"))
    figures = STANDINGS_SCHEMA.names[:4]
    cl.create_table(spark, cfg.path("standings"), STANDINGS_SCHEMA)

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = (df.select(*CHART_BEST_SCHEMA.names)
                .withColumn("player_bucket", cl.player_bucket()).persist())
        cl.merge_batch(spark, rows, cfg.path("chart_best"), batch_id, [*SCOPE, "chart_id"],
                       ["tournament_year", "player_bucket"])
        mine = cl.read_current(spark, cfg.path("chart_best"), CHART_BEST_SCHEMA,
                               [*SCOPE, "chart_id"],
                               rows.select("tournament_year", "player_bucket").distinct(),
                               rows.select(*SCOPE).distinct(), [cl.BUCKET_FIELD])
        sp = song_points(mine, SCOPE, k).join(
            mine.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("charts_played")), SCOPE)
        # Everyone else keeps the figures of the standings published before.
        others = (cl.read_version(spark, cfg.path("standings"), STANDINGS_SCHEMA, batch_id - 1)
                  .join(rows.select(*SCOPE).distinct(), SCOPE, "left_anti"))
        players = sp.select(*figures).unionByName(others.select(*figures)).persist()
        standings = strict_position(players, ["tournament_year"], "song_points")
        cl.write_version(standings.select(*STANDINGS_SCHEMA.names), cfg.path("standings"), batch_id)
        players.unpersist()
        rows.unpersist()

    return _start(chart_best, cfg, "live_leaderboard", batch)


def standings_table(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    return cl.read_latest_version(spark, cfg.path("standings"), STANDINGS_SCHEMA)


# --- headline figures of the running season ----------------------------------

DAY_CHART_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()), T.StructField("tournament_year", T.StringType()),
    T.StructField("chart_id", T.LongType()), T.StructField("score_date", T.DateType()),
    T.StructField("n", T.LongType()), T.StructField("fa", T.LongType()),
    T.StructField("max_ex", T.DoubleType()), T.StructField("max_points", T.LongType()),
])
REPORT_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()), T.StructField("tournament_year", T.StringType()),
    T.StructField("max_ex", T.DoubleType()), T.StructField("total_points", T.LongType()),
    T.StructField("song_points", T.LongType()), T.StructField("session_count", T.LongType()),
    T.StructField("fa_plus_steps", T.LongType()), T.StructField("submission_count", T.LongType()),
])


def report_from_day_charts(rows: DataFrame, k: int = 75) -> DataFrame:
    """Headline figures from per (player, season, chart, day) partials."""
    per_chart = rows.groupBy(*SCOPE, "chart_id").agg(F.max("max_points").alias("points"))
    charts = per_chart.groupBy(*SCOPE).agg(F.sum("points").alias("total_points")).join(
        song_points(per_chart, SCOPE, k), SCOPE)
    undated = F.max(F.when(F.col("score_date").isNull(), 1).otherwise(0))
    subs = rows.groupBy(*SCOPE).agg(
        F.max("max_ex").alias("max_ex"),
        (F.count_distinct("score_date") + undated).alias("session_count"),
        F.sum("fa").alias("fa_plus_steps"), F.sum("n").alias("submission_count"))
    return subs.join(charts, SCOPE).select(*REPORT_SCHEMA.names)


def run_live_season_report(spark: SparkSession, cfg: StreamConfig, seasons: DataFrame,
                           k: int = 75) -> StreamingQuery:
    """Headline figures per player of the running season, rewritten for the
    players each micro-batch touched."""
    ev = apply_stream_cutoff(_events(spark, cfg), seasons)
    partial = ev.groupBy(*SCOPE, "chart_id", "score_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fantastic_plus").alias("fa"),
        F.max("ex").alias("max_ex"), F.max("points").alias("max_points"))
    keys = [*SCOPE, "chart_id", "score_date"]

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = (df.select(*DAY_CHART_SCHEMA.names)
                .withColumn("player_bucket", cl.player_bucket()).persist())
        cl.merge_batch(spark, rows, cfg.path("day_charts"), batch_id, keys,
                       ["tournament_year", "player_bucket"])
        current = cl.read_current(spark, cfg.path("day_charts"), DAY_CHART_SCHEMA, keys,
                                  rows.select("tournament_year", "player_bucket").distinct(),
                                  rows.select(*SCOPE).distinct(), [cl.BUCKET_FIELD])
        report = report_from_day_charts(current, k)
        cl.merge_batch(spark, report, cfg.path("report"), batch_id, SCOPE)
        rows.unpersist()

    return _start(partial, cfg, "live_season_report", batch)


def season_report_table(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    return cl.read_current(spark, cfg.path("report"), REPORT_SCHEMA, SCOPE)


# --- activity per player and day ---------------------------------------------

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()), T.StructField("tournament_year", T.StringType()),
    T.StructField("score_date", T.DateType()), T.StructField("submissions", T.LongType()),
    T.StructField("charts", T.LongType()), T.StructField("best_ex", T.DoubleType()),
    T.StructField("first_play", T.StringType()), T.StructField("last_play", T.StringType()),
])


def run_player_day_activity(spark: SparkSession, cfg: StreamConfig) -> StreamingQuery:
    """Submissions, distinct charts, best EX and first/last play per player
    and play day; late rows update their own day whenever they arrive.
    A player-day's chart set is bounded by the charts of one season."""
    ev = _events(spark, cfg).where(F.col("score_date").isNotNull())
    agg = ev.groupBy(*SCOPE, "score_date").agg(
        F.count(F.lit(1)).alias("submissions"),
        F.size(F.collect_set("chart_id")).cast("long").alias("charts"),
        F.max("ex").alias("best_ex"), F.min("date_added").alias("first_play"),
        F.max("date_added").alias("last_play"))

    def batch(df: DataFrame, batch_id: int) -> None:
        cl.merge_batch(spark, df.select(*ACTIVITY_SCHEMA.names), cfg.path("player_days"), batch_id,
                       [*SCOPE, "score_date"], ["tournament_year"])

    return _start(agg, cfg, "player_day_activity", batch)


def player_day_table(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    return cl.read_current(spark, cfg.path("player_days"), ACTIVITY_SCHEMA,
                           [*SCOPE, "score_date"])


# --- distinct active players per day ------------------------------------------

PD_COUNT_SCHEMA = T.StructType([
    T.StructField("tournament_year", T.StringType()), T.StructField("score_date", T.DateType()),
    T.StructField("player_id", T.LongType()), T.StructField("n", T.LongType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("tournament_year", T.StringType()), T.StructField("score_date", T.DateType()),
    T.StructField("players", T.LongType()), T.StructField("submissions", T.LongType()),
    T.StructField("venue_share", T.DoubleType()),
])


def run_daily_active_players(spark: SparkSession, cfg: StreamConfig,
                             players: DataFrame) -> StreamingQuery:
    """Distinct active players, submissions and the venue-account share per
    play day.  State counts per (day, player); each micro-batch recomputes
    only the days it touched from that table, so no state row ever holds a
    day's whole player set."""
    ev = _events(spark, cfg).where(F.col("score_date").isNotNull())
    counts = ev.groupBy("tournament_year", "score_date", "player_id").agg(
        F.count(F.lit(1)).alias("n"))
    venue = players.select("player_id", "is_venue_account")
    keys = ["tournament_year", "score_date", "player_id"]

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = (df.select(*PD_COUNT_SCHEMA.names)
                .withColumn("play_month", _month("score_date")).persist())
        cl.merge_batch(spark, rows, cfg.path("day_players"), batch_id, keys,
                       ["tournament_year", "play_month"])
        current = cl.read_current(spark, cfg.path("day_players"), PD_COUNT_SCHEMA, keys,
                                  rows.select("tournament_year", "play_month").distinct(),
                                  rows.select("tournament_year", "score_date").distinct(),
                                  [MONTH_FIELD])
        days = (current.join(venue, "player_id", "left")
                .groupBy("tournament_year", "score_date").agg(
                    F.count(F.lit(1)).alias("players"), F.sum("n").alias("submissions"),
                    F.sum(F.when(F.col("is_venue_account"), F.col("n")).otherwise(0))
                    .alias("_venue")))
        out = days.select("tournament_year", "score_date", "players", "submissions",
                          (F.col("_venue") / F.col("submissions")).alias("venue_share"))
        cl.merge_batch(spark, out, cfg.path("daily"), batch_id, ["tournament_year", "score_date"])
        rows.unpersist()

    return _start(counts, cfg, "daily_active_players", batch)


def daily_active_table(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    return cl.read_current(spark, cfg.path("daily"), DAILY_SCHEMA, ["tournament_year", "score_date"])


# --- hourly plays per chart ----------------------------------------------------

HOUR_PLAYER_SCHEMA = T.StructType([
    T.StructField("tournament_year", T.StringType()), T.StructField("chart_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("player_id", T.LongType()),
    T.StructField("n", T.LongType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("tournament_year", T.StringType()), T.StructField("chart_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("plays", T.LongType()),
    T.StructField("players", T.LongType()),
])


def run_hourly_chart_plays(spark: SparkSession, cfg: StreamConfig) -> StreamingQuery:
    """Plays and distinct players per chart in hourly windows of play time.

    Windowed state is kept per (chart, hour, player) and checkpointed; each
    micro-batch recomputes the windows it touched.  Late plays land in their
    own window, however late they are.
    """
    ev = _events(spark, cfg).withColumn("played_at", play_instant("date_added")).where(
        F.col("played_at").isNotNull())
    counts = ev.groupBy("tournament_year", "chart_id", F.window("played_at", "1 hour"),
                        "player_id").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("tournament_year", "chart_id",
                           F.col("window.start").alias("window_start"), "player_id", "n")
    keys = ["tournament_year", "chart_id", "window_start", "player_id"]
    win = ["tournament_year", "chart_id", "window_start"]

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*HOUR_PLAYER_SCHEMA.names).withColumn(
            "play_month", _month(F.to_date(F.to_utc_timestamp("window_start", F.current_timezone())))
        ).persist()
        cl.merge_batch(spark, rows, cfg.path("hour_players"), batch_id, keys,
                       ["tournament_year", "play_month"])
        current = cl.read_current(spark, cfg.path("hour_players"), HOUR_PLAYER_SCHEMA, keys,
                                  rows.select("tournament_year", "play_month").distinct(),
                                  rows.select(*win).distinct(), [MONTH_FIELD])
        out = (current.groupBy(*win)
               .agg(F.sum("n").alias("plays"), F.count(F.lit(1)).alias("players")))
        cl.merge_batch(spark, out, cfg.path("hourly"), batch_id, win)
        rows.unpersist()

    return _start(counts, cfg, "hourly_chart_plays", batch)


def hourly_table(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    return cl.read_current(spark, cfg.path("hourly"), HOURLY_SCHEMA,
                           ["tournament_year", "chart_id", "window_start"])


# --- history of each chart's EX record ---------------------------------------

CHART = ["tournament_year", "chart_id"]
MARK_SCHEMA = T.StructType([
    T.StructField("tournament_year", T.StringType()), T.StructField("chart_id", T.LongType()),
    T.StructField("ex_raw", T.LongType()), T.StructField("event_id", T.LongType()),
    T.StructField("player_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
])
RECORD_SCHEMA = T.StructType([
    T.StructField("record_no", T.LongType()), T.StructField("event_id", T.LongType()),
    T.StructField("player_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("ex", T.DoubleType()), T.StructField("previous_player_id", T.LongType()),
    T.StructField("previous_ex", T.DoubleType()),
])
HISTORY_SCHEMA = T.StructType([
    *MARK_SCHEMA.fields[:2], T.StructField("records", T.ArrayType(RECORD_SCHEMA)),
])


def records_of(marks: DataFrame) -> DataFrame:
    """Each chart's records, from the first submission with each EX on it."""
    in_order = Window.partitionBy(*CHART).orderBy("received_at", "event_id")
    best_before = F.max("ex_raw").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    records = (marks.withColumn("_before", best_before)
               .where(F.col("_before").isNull() | (F.col("ex_raw") > F.col("_before")))
               .withColumn("ex", ex_percent("ex_raw"))
               .withColumn("record_no", F.row_number().over(in_order).cast("long"))
               .withColumn("previous_player_id", F.lag("player_id").over(in_order))
               .withColumn("previous_ex", F.lag("ex").over(in_order)))
    return records.groupBy(*CHART).agg(
        F.array_sort(F.collect_list(F.struct(*RECORD_SCHEMA.names))).alias("records"))


def run_chart_record_history(spark: SparkSession, cfg: StreamConfig, seasons: DataFrame) -> StreamingQuery:
    """Keep the history of every chart's EX record up to date.

    Only the first submission with an EX can set a record with it, so state
    and table hold one row per chart and EX: at most 10,001 per chart, however
    often it is played.  Submissions may arrive in any order; the records of
    the charts that a micro-batch touched are worked out again and replaced
    as a whole.  Earlier deliveries of known events count as well.
    """
    events = _events(spark, cfg).unionByName(_events(spark, cfg, "earlier_deliveries"))
    ev = apply_stream_cutoff(events, seasons).where(F.col("ex").isNotNull())
    ev = ev.withColumn("ex_raw", F.round(F.col("ex") * 100).cast("long"))
    first = F.min_by(F.struct("event_id", "player_id", "received_at"), F.struct("received_at", "event_id"))
    marks = ev.groupBy(*CHART, "ex_raw").agg(first.alias("first"))

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*CHART, "ex_raw", "first.*").persist()
        cl.merge_batch(spark, rows, cfg.path("record_marks"), batch_id, [*CHART, "ex_raw"], ["tournament_year"])
        current = cl.read_current(spark, cfg.path("record_marks"), MARK_SCHEMA, [*CHART, "ex_raw"],
                                  rows.select("tournament_year").distinct(), rows.select(*CHART).distinct())
        cl.merge_batch(spark, records_of(current), cfg.path("record_history"), batch_id, CHART)
        rows.unpersist()

    return _start(marks, cfg, "chart_record_history", batch)


def record_history_table(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """One row per record."""
    charts = cl.read_current(spark, cfg.path("record_history"), HISTORY_SCHEMA, CHART)
    return charts.select(*CHART, F.explode("records").alias("r")).select(*CHART, "r.*")


# --- players who have gone quiet ---------------------------------------------

PLAY_DAYS_SCHEMA = T.StructType([
    T.StructField("player_id", T.LongType()), T.StructField("tournament_year", T.StringType()),
    T.StructField("days", T.ArrayType(T.DateType())),
])
NOTICE_SCHEMA = T.StructType([
    *PLAY_DAYS_SCHEMA.fields[:2], T.StructField("last_played", T.DateType()),
    T.StructField("returned_on", T.DateType()), T.StructField("status", T.StringType()),
])
SPELL = [*SCOPE, "last_played"]


def _season_clock(players: DataFrame) -> DataFrame:
    """The latest play day of each season, of any player: one row per season."""
    return players.groupBy("tournament_year").agg(F.max(F.element_at("days", -1)).alias("latest"))


def quiet_spells(players: DataFrame, idle_days: int) -> DataFrame:
    """Times of more than ``idle_days`` without play, from each player's sorted play days.

    The season's latest play day is the clock, so a spell is found while it lasts.
    """
    gaps = F.transform("days", lambda day, i: F.struct(day.alias("last_played"), F.get("days", i + 1).alias("returned_on")))
    until = F.coalesce("returned_on", "latest")
    return (players.join(F.broadcast(_season_clock(players)), "tournament_year")
            .select(*SCOPE, "latest", F.inline(gaps)).where(F.datediff(until, "last_played") > idle_days)
            .select(*SPELL, "returned_on"))


def _standing_notices(notices: DataFrame) -> DataFrame:
    """The last word on each spell, without those withdrawn."""
    last = notices.groupBy(*SPELL).agg(F.max_by(F.struct("returned_on", "status"), cl.BATCH).alias("n"))
    return last.select(*SPELL, "n.*").where("status <> 'withdrawn'")


def run_quiet_players(spark: SparkSession, cfg: StreamConfig, idle_days: int = 14) -> StreamingQuery:
    """Give notice of players who stop playing, and of their return.

    State holds each player's play days, at most one for each day of a season.  A micro-batch moves
    the season's clock for everyone, so the spells of its seasons are worked out again from one small
    row per player, and what differs from the notices given so far is appended to ``quiet_notices``:
    ``quiet``, ``returned``, or ``withdrawn`` when a late submission shows that there was no such spell.
    A replayed micro-batch compares with the same earlier notices and adds only those still missing.
    """
    days = _events(spark, cfg).where(F.col("score_date").isNotNull()).groupBy(*SCOPE).agg(
        F.sort_array(F.collect_set("score_date")).alias("days"))
    cl.create_table(spark, cfg.path("quiet_notices"), NOTICE_SCHEMA)

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*PLAY_DAYS_SCHEMA.names).persist()
        cl.merge_batch(spark, rows, cfg.path("play_days"), batch_id, SCOPE, ["tournament_year"])
        seasons = rows.select("tournament_year").distinct()
        players = cl.read_current(spark, cfg.path("play_days"), PLAY_DAYS_SCHEMA, SCOPE, seasons)
        status = F.when(F.col("returned_on").isNull(), "quiet").otherwise("returned")
        spells = quiet_spells(players, idle_days).withColumn("status", status)
        given = spark.read.schema(cl.with_batch(NOTICE_SCHEMA)).parquet(cfg.path("quiet_notices")).where(F.col(cl.BATCH) < batch_id)
        before = (_standing_notices(given).join(seasons, "tournament_year", "left_semi")
                  .select(*SPELL, F.struct("returned_on", "status").alias("before")))
        changed = (spells.select(*SPELL, F.struct("returned_on", "status").alias("now")).join(before, SPELL, "full")
                   .where(~F.col("now").eqNullSafe(F.col("before")))
                   .select(*SPELL, "now.returned_on", F.coalesce("now.status", F.lit("withdrawn")).alias("status")))
        cl.append_once(spark, changed, cfg.path("quiet_notices"), batch_id, SPELL)
        rows.unpersist()

    return _start(days, cfg, "quiet_players", batch)


def quiet_players_table(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """One row per quiet spell that stands; one that still lasts is as long as the season's clock says."""
    notices = spark.read.schema(cl.with_batch(NOTICE_SCHEMA)).parquet(cfg.path("quiet_notices"))
    clock = _season_clock(cl.read_current(spark, cfg.path("play_days"), PLAY_DAYS_SCHEMA, SCOPE))
    quiet = F.datediff(F.coalesce("returned_on", "latest"), "last_played").cast("long")
    return (_standing_notices(notices).join(F.broadcast(clock), "tournament_year")
            .select(*SPELL, "returned_on", quiet.alias("quiet_days")))
