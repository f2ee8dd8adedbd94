"""Data-quality reports over exports, the live log, the catalog and players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.functions.columns import play_instant, score_date
from scoreboard.functions.text import fold_key, nfc_trim
from scoreboard.plans.inputs import SeasonInputs
from scoreboard.plans.sql_inputs import parsed_date, parsed_instant, with_inputs
from scoreboard.plans.storage import write_snapshot
from scoreboard.session import run_folder
from scoreboard.sources.exports import export_charts
from scoreboard.sources.feed import feed_submissions

SCOPE = ["player_id", "tournament_year"]


def _catalog_keys(i: SeasonInputs) -> DataFrame:
    return i.tables.chart_catalog.select("tournament_year", "chart_id").distinct()


def export_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fault counts for every export document, superseded ones included.

    Score-level counts are taken per chart entry with higher-order functions
    over the entry's ``scores`` array, so submissions are never exploded.
    """
    i = SeasonInputs(spark, base_dir)
    exports = i.tables.score_exports
    ends = i.seasons.select("tournament_year", "cutoff_date")
    # Whole documents are not read: only the two fields projected on the scan.
    fields = F.arrays_zip(F.col("charts.id").alias("id"), F.col("charts.scores").alias("scores"))
    entries = exports.select("export_id", "tournament_year", F.explode(fields).alias("e"))
    sc = F.coalesce(F.col("e.scores"), F.array())
    entries = entries.join(F.broadcast(ends), "tournament_year", "left").select(
        "export_id", "tournament_year", F.col("e.id").alias("chart_id"),
        (F.size(sc) == 0).alias("unplayed"),
        F.size(sc).alias("n_scores"),
        F.size(F.filter(sc, lambda s: score_date(s["dateAdded"]).isNull())).alias("n_bad"),
        F.size(F.filter(sc, lambda s: s["ex"].isNull())).alias("n_null_ex"),
        F.size(F.filter(sc, lambda s: score_date(s["dateAdded"]) > F.col("cutoff_date")))
        .alias("n_after"))
    known = _catalog_keys(i).withColumn("known", F.lit(True))
    entries = entries.join(known, ["tournament_year", "chart_id"], "left")
    per_export = entries.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("chart_entries"),
        F.count_if(F.col("known").isNull()).alias("unknown_charts"),
        (F.count(F.lit(1)) - F.count_distinct("chart_id")).alias("repeated_charts"),
        F.count_if("unplayed").alias("unplayed_charts"),
        F.sum("n_scores").alias("scores"), F.sum("n_bad").alias("bad_dates"),
        F.sum("n_null_ex").alias("null_ex"), F.sum("n_after").alias("after_cutoff"))
    latest = exports.groupBy(*SCOPE).agg(
        F.max_by("export_id", F.struct("exported_at", "export_id")).alias("_latest"))
    out = (exports.select("export_id", *SCOPE).join(per_export, "export_id", "left")
           .join(latest, SCOPE, "left"))
    counts = ["chart_entries", "unknown_charts", "repeated_charts", "unplayed_charts",
              "scores", "bad_dates", "null_ex", "after_cutoff"]
    return out.select("export_id", *SCOPE,
                      *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                      (F.col("export_id") != F.col("_latest")).alias("superseded"))


EXPORT_QUALITY_REPORT_SQL = f"""
WITH ent AS (
  SELECT export_id, tournament_year, unnest(charts) AS e FROM score_exports
),
sc AS (
  SELECT export_id, tournament_year, e.id AS chart_id, unnest(e.scores) AS s FROM ent
),
keys AS (SELECT DISTINCT tournament_year, chart_id FROM chart_catalog),
pe AS (
  SELECT export_id, count(*) AS chart_entries,
         count(*) FILTER (WHERE k.chart_id IS NULL) AS unknown_charts,
         count(*) - count(DISTINCT ent.e.id) AS repeated_charts,
         count(*) FILTER (WHERE e.scores IS NULL OR len(e.scores) = 0) AS unplayed_charts
  FROM ent LEFT JOIN keys k ON k.tournament_year = ent.tournament_year AND k.chart_id = ent.e.id
  GROUP BY export_id
),
ps AS (
  SELECT export_id, count(*) AS scores,
         count(*) FILTER (WHERE {parsed_date('s.dateAdded')} IS NULL) AS bad_dates,
         count(*) FILTER (WHERE s.ex IS NULL) AS null_ex,
         count(*) FILTER (WHERE {parsed_date('s.dateAdded')} > se.cutoff_date) AS after_cutoff
  FROM sc LEFT JOIN seasons se USING (tournament_year) GROUP BY export_id
)
SELECT x.export_id, x.player_id, x.tournament_year,
       coalesce(chart_entries, 0) AS chart_entries, coalesce(unknown_charts, 0) AS unknown_charts,
       coalesce(repeated_charts, 0) AS repeated_charts, coalesce(unplayed_charts, 0) AS unplayed_charts,
       coalesce(scores, 0) AS scores, coalesce(bad_dates, 0) AS bad_dates,
       coalesce(null_ex, 0) AS null_ex, coalesce(after_cutoff, 0) AS after_cutoff,
       EXISTS (SELECT 1 FROM score_exports y WHERE y.player_id = x.player_id
               AND y.tournament_year = x.tournament_year
               AND (y.exported_at > x.exported_at
                    OR (y.exported_at = x.exported_at AND y.export_id > x.export_id))) AS superseded
FROM score_exports x LEFT JOIN pe USING (export_id) LEFT JOIN ps USING (export_id)"""


def cutoff_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player and season with a cutoff: submissions after the cutoff or
    without a usable date, from exports and the live log together."""
    i = SeasonInputs(spark, base_dir)
    cols = [*SCOPE, "score_date"]
    rows = i.scores(cutoff=False).select(*cols).unionByName(i.feed(cutoff=False).select(*cols))
    ends = F.broadcast(i.seasons.where(F.col("cutoff_date").isNotNull())
                       .select("tournament_year", "cutoff_date"))
    rows = rows.join(ends, "tournament_year")
    return rows.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("score_date") > F.col("cutoff_date")).alias("after_cutoff"),
        F.count_if(F.col("score_date").isNull()).alias("undated"),
        F.max("score_date").alias("last_date"))


CUTOFF_VIOLATIONS_SQL = with_inputs(
    """r AS (SELECT player_id, tournament_year, score_date FROM x_scores
             UNION ALL SELECT player_id, tournament_year, score_date FROM feed1)""") + """
SELECT player_id, tournament_year, count(*) AS total,
       count(*) FILTER (WHERE score_date > cutoff_date) AS after_cutoff,
       count(*) FILTER (WHERE score_date IS NULL) AS undated, max(score_date) AS last_date
FROM r JOIN seasons USING (tournament_year) WHERE cutoff_date IS NOT NULL GROUP BY ALL"""


def orphan_chart_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions on charts missing from their season's catalog, per player,
    season and chart, exports and live log together, no cutoff."""
    i = SeasonInputs(spark, base_dir)
    cols = [*SCOPE, "chart_id"]
    rows = i.scores(cutoff=False).select(*cols).unionByName(i.feed(cutoff=False).select(*cols))
    orphans = rows.join(_catalog_keys(i), ["tournament_year", "chart_id"], "left_anti")
    return orphans.groupBy(*cols).agg(F.count(F.lit(1)).alias("submissions"))


ORPHAN_CHART_SCORES_SQL = with_inputs(
    """r AS (SELECT player_id, tournament_year, chart_id FROM x_scores
             UNION ALL SELECT player_id, tournament_year, chart_id FROM feed1)""") + """
SELECT player_id, tournament_year, chart_id, count(*) AS submissions FROM r
WHERE NOT EXISTS (SELECT 1 FROM chart_catalog c WHERE c.tournament_year = r.tournament_year
                  AND c.chart_id = r.chart_id)
GROUP BY ALL"""


def export_catalog_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season chart: export entries whose attributes differ from the
    catalog version in effect (title, normalised title, points, level)."""
    i = SeasonInputs(spark, base_dir)
    entries = export_charts(i.tables.score_exports, {
        "chart_id": "id", "x_title": "title", "x_points": "points", "x_level": "meter"})
    cat = i.catalog.select("tournament_year", "chart_id", "title", "points", "level")
    j = entries.join(cat, ["tournament_year", "chart_id"])

    def differs(a, b):
        return ~F.col(a).eqNullSafe(b) if isinstance(b, F.Column) else ~F.col(a).eqNullSafe(F.col(b))

    out = j.groupBy("tournament_year", "chart_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(differs("x_title", "title")).alias("title_diffs"),
        F.count_if(differs("x_points", "points")).alias("points_diffs"),
        F.count_if(differs("x_level", "level")).alias("level_diffs"))
    # Byte-equal titles stay equal after normalising, so the Python
    # normaliser only sees the entries whose titles differ.
    normalised = (j.where(differs("x_title", "title"))
                  .where(~nfc_trim("x_title").eqNullSafe(nfc_trim("title")))
                  .groupBy("tournament_year", "chart_id")
                  .agg(F.count(F.lit(1)).alias("title_diffs_normalised")))
    out = out.join(normalised, ["tournament_year", "chart_id"], "left").select(
        "tournament_year", "chart_id", "entries", "title_diffs",
        F.coalesce("title_diffs_normalised", F.lit(0)).alias("title_diffs_normalised"),
        "points_diffs", "level_diffs")
    return out.where((F.col("title_diffs") + F.col("title_diffs_normalised")
                      + F.col("points_diffs") + F.col("level_diffs")) > 0)


EXPORT_CATALOG_DRIFT_SQL = with_inputs(
    """j AS (SELECT e.tournament_year, e.e.id AS chart_id, e.e.title AS x_title,
                    e.e.points AS x_points, e.e.meter AS x_level, c.title, c.points, c.level
             FROM entries e JOIN catalog_cur c ON c.tournament_year = e.tournament_year
                                              AND c.chart_id = e.e.id)""") + """
SELECT tournament_year, chart_id, count(*) AS entries,
       count(*) FILTER (WHERE x_title IS DISTINCT FROM title) AS title_diffs,
       count(*) FILTER (WHERE trim(nfc_normalize(x_title)) IS DISTINCT FROM trim(nfc_normalize(title)))
         AS title_diffs_normalised,
       count(*) FILTER (WHERE x_points IS DISTINCT FROM points) AS points_diffs,
       count(*) FILTER (WHERE x_level IS DISTINCT FROM level) AS level_diffs
FROM j GROUP BY ALL
HAVING title_diffs + title_diffs_normalised + points_diffs + level_diffs > 0"""

def range_rules() -> dict[str, F.Column]:
    """Validation rules for submission values, by name (EX in hundredths)."""
    return {
        "ex_range": (F.col("ex_raw") < 0) | (F.col("ex_raw") > 10000),
        "points_negative": F.col("points") < 0,
        "points_over_value": F.col("points") > F.col("point_value"),
        "fa_plus_negative": F.col("fantastic_plus") < 0,
        "clear_type_range": (F.col("clear_type") < 0) | (F.col("clear_type") > 5),
    }


def range_violations(rows: DataFrame) -> DataFrame:
    """One row per (submission, violated rule); NULL comparisons violate nothing."""
    rules = F.array(*[F.when(cond, F.lit(name)) for name, cond in range_rules().items()])
    return rows.withColumn("rule", F.explode(F.filter(rules, lambda r: r.isNotNull())))


def score_range_violations(spark: SparkSession, base_dir: str,
                           quarantine_dir: str | None = None) -> DataFrame:
    """Violations of value ranges per source, season and rule, checked on
    submissions of charts with a catalog version; the violating submissions
    are written to a quarantine table with their rule."""
    i = SeasonInputs(spark, base_dir)
    cols = ["player_id", "tournament_year", "chart_id", "date_added", "clear_type",
            "fantastic_plus", "ex_raw", "points"]
    exp = i.scores(cutoff=False, keep_raw_ex=True).select(F.lit("export").alias("source"), *cols)
    fd = i.feed(cutoff=False, keep_raw_ex=True).select(F.lit("feed").alias("source"), *cols)
    values = i.catalog.select("tournament_year", "chart_id", F.col("points").alias("point_value"))
    rows = exp.unionByName(fd).join(values, ["tournament_year", "chart_id"])
    bad = range_violations(rows)
    stored = write_snapshot(spark, bad, "score_range_quarantine",
                            quarantine_dir or run_folder(spark, "score_range_quarantine"),
                            partition_by=["source", "tournament_year"])
    return stored.groupBy("source", "tournament_year", "rule").agg(
        F.count(F.lit(1)).alias("violations"))


SCORE_RANGE_VIOLATIONS_SQL = with_inputs(
    """r AS (SELECT 'export' AS source, tournament_year, chart_id, clear_type, fantastic_plus,
                    ex_raw, points FROM x_scores
             UNION ALL SELECT 'feed', tournament_year, chart_id, clear_type, fantastic_plus,
                    ex_raw, points FROM feed1)""",
    """j AS (SELECT r.*, c.points AS point_value FROM r JOIN catalog_cur c USING (tournament_year, chart_id))""",
    """v AS (SELECT source, tournament_year, 'ex_range' AS rule FROM j WHERE ex_raw < 0 OR ex_raw > 10000
             UNION ALL SELECT source, tournament_year, 'points_negative' FROM j WHERE points < 0
             UNION ALL SELECT source, tournament_year, 'points_over_value' FROM j WHERE points > point_value
             UNION ALL SELECT source, tournament_year, 'fa_plus_negative' FROM j WHERE fantastic_plus < 0
             UNION ALL SELECT source, tournament_year, 'clear_type_range' FROM j
                       WHERE clear_type < 0 OR clear_type > 5)""") + """
SELECT source, tournament_year, rule, count(*) AS violations FROM v GROUP BY ALL"""


def top_score_after_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charts whose site top score falls after the cutoff (or is undated) and
    so drop out of best scores, with the points lost and the best points
    still available from submissions up to the cutoff."""
    i = SeasonInputs(spark, base_dir)
    ends = F.broadcast(i.seasons.where(F.col("cutoff_date").isNotNull())
                       .select("tournament_year", "cutoff_date"))
    tops = (i.best(cutoff=False).join(ends, "tournament_year")
            .where(F.col("score_date").isNull() | (F.col("score_date") > F.col("cutoff_date")))
            .groupBy(*SCOPE, "chart_id").agg(F.max("points").alias("top_points")))
    fallback = (i.scores().groupBy(*SCOPE, "chart_id")
                .agg(F.max("points").alias("fallback_points")))
    return tops.join(fallback, [*SCOPE, "chart_id"], "left")


TOP_SCORE_AFTER_CUTOFF_SQL = with_inputs(
    """t AS (SELECT b.player_id, b.tournament_year, b.chart_id, max(b.points) AS top_points
             FROM x_best b JOIN seasons s USING (tournament_year)
             WHERE s.cutoff_date IS NOT NULL AND (b.score_date IS NULL OR b.score_date > s.cutoff_date)
             GROUP BY ALL)""",
    """f AS (SELECT player_id, tournament_year, chart_id, max(points) AS fallback_points
             FROM scores GROUP BY ALL)""") + """
SELECT t.*, f.fallback_points FROM t LEFT JOIN f USING (player_id, tournament_year, chart_id)"""


def feed_redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day (UTC): deliveries, events first delivered that day,
    exact repeats and retries of events first delivered earlier.

    Rows of one event that arrived at the same time are copies.  They are
    collapsed first with a partially aggregated group-by on those two columns,
    so a hot event's copies never reach one task and no text is shuffled.
    Deliveries and first deliveries are then counted per day on their own:
    what is not a first delivery is a retry, so no event is joined or sorted.
    """
    feed = SeasonInputs(spark, base_dir).tables.score_feed.where(F.col("event_id").isNotNull())
    copies = feed.groupBy("event_id", "received_at").agg(F.count(F.lit(1)).alias("_copies"))
    first = (copies.where(F.col("received_at").isNotNull()).groupBy("event_id")
             .agg(F.min("received_at").alias("received_at"),
                  F.min_by("_copies", "received_at").alias("_first_copies")))
    day = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())).alias("arrival_day")
    rows = copies.groupBy(day).agg(F.sum("_copies").alias("rows"),
                                   F.sum(F.col("_copies") - 1).alias("exact_repeats"))
    firsts = first.groupBy(day).agg(F.count(F.lit(1)).alias("events"),
                                    F.sum("_first_copies").alias("_firsts"))
    retries = F.when(F.col("arrival_day").isNotNull(), F.col("rows") - F.coalesce("_firsts", F.lit(0)))
    return rows.join(firsts, "arrival_day", "left").select(
        "arrival_day", "rows", F.coalesce("events", F.lit(0)).alias("events"), "exact_repeats",
        F.coalesce(retries, F.lit(0)).alias("retries"))


FEED_REDELIVERY_REPORT_SQL = """
WITH f AS (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS arrival_day,
                  min(received_at) OVER (PARTITION BY event_id) AS first_at FROM score_feed),
c AS (SELECT arrival_day, event_id, received_at, first_at, count(*) AS copies
      FROM f GROUP BY arrival_day, event_id, received_at, first_at, player_id, tournament_year,
               chart_id, date_added, clear_type, fantastic_plus, ex, points, client, note)
SELECT arrival_day, sum(copies)::BIGINT AS rows,
       count(DISTINCT event_id) FILTER (WHERE received_at = first_at) AS events,
       sum(copies - 1)::BIGINT AS exact_repeats,
       sum(CASE WHEN received_at > first_at THEN copies ELSE 0 END)::BIGINT AS retries
FROM c GROUP BY arrival_day"""


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late live submissions arrive, per season and play day."""
    i = SeasonInputs(spark, base_dir)
    subs = i.feed(cutoff=False)
    lag = (F.unix_micros("received_at") - F.unix_micros(play_instant("date_added"))) / F.lit(1e6)
    ends = F.broadcast(i.seasons.select("tournament_year", "cutoff_date"))
    arrival = F.to_date(F.to_utc_timestamp("received_at", F.current_timezone()))
    per_day = (subs.where(F.col("score_date").isNotNull()).join(ends, "tournament_year", "left")
               .withColumn("lag", lag)
               .groupBy("tournament_year", "score_date").agg(
                   F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("lag") > 3600).alias("late_hour"),
                   F.count_if(F.col("lag") > 86400).alias("late_day"),
                   F.count_if(arrival > F.col("cutoff_date")).alias("after_cutoff_arrivals"),
                   F.max("lag").alias("max_lag_s")))
    raw = i.tables.score_feed
    deliveries = (raw.withColumn("score_date", score_date("date_added"))
                  .where(F.col("score_date").isNotNull())
                  .groupBy("tournament_year", "score_date")
                  .agg(F.count(F.lit(1)).alias("deliveries")))
    return per_day.join(deliveries, ["tournament_year", "score_date"], "left")


LATE_ARRIVAL_REPORT_SQL = with_inputs(
    f"""l AS (SELECT f.*, (epoch_us(timezone('UTC', received_at))
                          - epoch_us({parsed_instant('date_added')})) / 1e6 AS lag,
                    s.cutoff_date
             FROM feed1 f LEFT JOIN seasons s USING (tournament_year) WHERE score_date IS NOT NULL)""",
    f"""d AS (SELECT tournament_year, {parsed_date('date_added')} AS score_date, count(*) AS deliveries
             FROM score_feed GROUP BY ALL)""") + """
SELECT l.tournament_year, l.score_date, count(*) AS rows,
       count(*) FILTER (WHERE lag > 3600) AS late_hour,
       count(*) FILTER (WHERE lag > 86400) AS late_day,
       count(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) > cutoff_date)
         AS after_cutoff_arrivals,
       max(lag) AS max_lag_s, any_value(d.deliveries) AS deliveries
FROM l LEFT JOIN d USING (tournament_year, score_date) GROUP BY l.tournament_year, l.score_date"""


def handle_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of distinct accounts whose handles match once case, surrounding
    white space and Unicode composition are ignored."""
    players = SeasonInputs(spark, base_dir).tables.players
    keyed = players.select(fold_key("handle").alias("handle_key"), "player_id").distinct()
    out = keyed.groupBy("handle_key").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.array_sort(F.collect_list("player_id")).alias("player_ids"))
    return out.where(F.col("accounts") >= 2)


def client_fault_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release of the client software, how many of its submissions arrive
    with faults, over a day late or repeatedly.

    The release is the client text up to its first space; it is cut out on
    the scan, so the long diagnostics behind it are never shuffled.
    """
    i = SeasonInputs(spark, base_dir)
    release = F.substring_index("client", " ", 1)
    subs = feed_submissions(
        i.tables.score_feed.withColumn("release", release),
        ["release", "player_id", "tournament_year", "chart_id", "date_added", "ex", "points"],
        with_deliveries=True)
    known = i.tables.chart_catalog.select("tournament_year", "chart_id").distinct().withColumn(
        "known", F.lit(True))
    lag = F.unix_micros("received_at") - F.unix_micros(play_instant("date_added"))
    return (subs.join(known, ["tournament_year", "chart_id"], "left")
            .groupBy("release").agg(
                F.count(F.lit(1)).alias("submissions"),
                F.count_distinct("player_id").alias("players"),
                F.count_if(score_date("date_added").isNull()).alias("bad_dates"),
                F.count_if(F.col("ex").isNull() | F.col("points").isNull()).alias("missing_values"),
                F.count_if(F.col("known").isNull()).alias("unknown_charts"),
                F.count_if(lag > 86_400_000_000).alias("late_day"),
                F.count_if(F.col("deliveries") > 1).alias("repeated")))


CLIENT_FAULT_REPORT_SQL = f"""
WITH f AS (SELECT *, {parsed_instant('date_added')} AS played_at,
                  count(*) OVER (PARTITION BY event_id) AS deliveries
           FROM score_feed
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)
SELECT split_part(client, ' ', 1) AS release, count(*) AS submissions,
       count(DISTINCT player_id) AS players, count(*) FILTER (WHERE played_at IS NULL) AS bad_dates,
       count(*) FILTER (WHERE ex IS NULL OR points IS NULL) AS missing_values,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM chart_catalog c
                        WHERE c.tournament_year = f.tournament_year AND c.chart_id = f.chart_id))
         AS unknown_charts,
       count(*) FILTER (WHERE epoch_us(timezone('UTC', received_at)) - epoch_us(played_at)
                              > 86400000000) AS late_day,
       count(*) FILTER (WHERE deliveries > 1) AS repeated
FROM f GROUP BY ALL"""
