"""Flat tables derived from the nested exports, the feed and the catalog,
and the batch ingest job that writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.operators.catalog import catalog_current as current_versions
from scoreboard.operators.catalog import duplicate_keys as dup_keys
from scoreboard.operators.catalog import stack_charts as stack
from scoreboard.plans.inputs import SCORE_COLUMNS, SeasonInputs
from scoreboard.plans.sql_inputs import with_inputs
from scoreboard.plans.storage import finish_run, new_run_id, read_latest_runs, write_season_run, write_snapshot
from scoreboard.session import run_folder
from scoreboard.sources import exports as ex
from scoreboard.sources.feed import feed_submissions
from scoreboard.sources.tables import read_table

SCOPE = ["player_id", "tournament_year"]


def export_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart attributes of every entry of each player-season's latest export."""
    return ex.export_charts(SeasonInputs(spark, base_dir).tables.score_exports)


EXPORT_CHARTS_SQL = with_inputs() + """
SELECT player_id, tournament_year, e.id AS chart_id, e.points AS points, e.playstyle AS playstyle,
       e.title AS title, e.subtitle AS subtitle, e.artist AS artist, e.pack AS pack,
       e.stepartist AS step_artist, e.techDescription AS tech_description,
       e.difficulty AS difficulty, e.meter AS level, e.minBpm AS min_bpm, e.maxBpm AS max_bpm,
       e.isNoCmod AS is_no_cmod
FROM entries"""


def export_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every submission of the latest exports, EX as a percentage, no cutoff."""
    return SeasonInputs(spark, base_dir).scores(cutoff=False).select(*SCORE_COLUMNS)


EXPORT_SCORES_SQL = with_inputs() + """
SELECT player_id, tournament_year, chart_id, date_added, clear_type, fantastic_plus, ex,
       points, score_date FROM x_scores"""


def export_best_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The site's top score of each entry of the latest exports, no cutoff."""
    return SeasonInputs(spark, base_dir).best(cutoff=False).select(*SCORE_COLUMNS)


EXPORT_BEST_SCORES_SQL = with_inputs() + """
SELECT player_id, tournament_year, chart_id, date_added, clear_type, fantastic_plus, ex,
       points, score_date FROM x_best"""


def season_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores (kind 'score') and best scores (kind 'best') that count for
    their season under its inclusive cutoff."""
    i = SeasonInputs(spark, base_dir)
    scores = i.scores().select(F.lit("score").alias("kind"), *SCORE_COLUMNS)
    best = i.best().select(F.lit("best").alias("kind"), *SCORE_COLUMNS)
    return scores.unionByName(best)


SEASON_CUTOFF_SQL = with_inputs() + """
SELECT 'score' AS kind, player_id, tournament_year, chart_id, date_added, clear_type,
       fantastic_plus, ex, points, score_date FROM scores
UNION ALL
SELECT 'best', player_id, tournament_year, chart_id, date_added, clear_type,
       fantastic_plus, ex, points, score_date FROM best"""


def catalog_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chart version in effect per (season, chart) and its version count."""
    return current_versions(read_table(spark, base_dir, "chart_catalog"))


CATALOG_CURRENT_SQL = """
SELECT tournament_year, chart_id, points, playstyle, title, subtitle, artist, pack,
       step_artist, tech_description, difficulty, level, min_bpm, max_bpm, is_no_cmod,
       published_at, count(*) OVER (PARTITION BY tournament_year, chart_id) AS versions
FROM chart_catalog
QUALIFY row_number() OVER (PARTITION BY tournament_year, chart_id ORDER BY published_at DESC) = 1"""


def stack_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seasons' charts as one season-tagged dimension."""
    return stack(SeasonInputs(spark, base_dir).catalog)


STACK_CHARTS_SQL = with_inputs() + """
SELECT chart_id, title, subtitle, difficulty, level, is_no_cmod, points AS point_value,
       tournament_year FROM catalog_cur"""


def stack_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """All export seasons' counting scores, season-tagged, repeats kept."""
    return SeasonInputs(spark, base_dir).scores().select(*SCORE_COLUMNS)


STACK_SCORES_SQL = with_inputs() + """
SELECT player_id, tournament_year, chart_id, date_added, clear_type, fantastic_plus, ex,
       points, score_date FROM scores"""


UNIFIED_COLUMNS = ["source", "player_id", "tournament_year", "chart_id", "date_added",
                   "score_date", "clear_type", "fantastic_plus", "ex", "points"]


def unified_scores_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return SeasonInputs(spark, base_dir).unified(with_source=True).select(*UNIFIED_COLUMNS)


def unified_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export seasons and the live log as one counting-submission table,
    written partitioned by season and returned as stored."""
    return write_snapshot(spark, unified_scores_frame(spark, base_dir), "unified_scores",
                          out_dir, partition_by=["tournament_year"])


UNIFIED_SCORES_SQL = with_inputs() + """
SELECT source, player_id, tournament_year, chart_id, date_added, score_date, clear_type,
       fantastic_plus, ex, points FROM unified"""


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog keys (season, chart) occurring in more than one row."""
    return dup_keys(read_table(spark, base_dir, "chart_catalog"), ["tournament_year", "chart_id"])


DUPLICATE_KEYS_SQL = """
SELECT tournament_year, chart_id, count(*) AS count FROM chart_catalog
WHERE tournament_year IS NOT NULL AND chart_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1"""


def ingest_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   run_id: str | None = None, exports: DataFrame | None = None) -> DataFrame:
    """Batch ingest of the nested season exports.

    Reads the exports with their declared schema, keeps each player-season's
    latest export (superseded ones are never loaded), and writes the flat
    ``charts``, ``scores`` and ``best_scores`` tables plus a
    ``quarantine`` table of scores whose ``dateAdded`` does not parse, each
    partitioned by season.  A re-run replaces the output of the seasons it
    covers.  ``exports`` gives the documents from elsewhere, such as raw JSON
    files read by ``read_export_json``; seasons always come from ``base_dir``.

    The flat charts and best scores each read only their own fields of the
    nested documents.

    Returns one summary row per player-season with an export.
    """
    out = (out_dir or run_folder(spark, "ingest_exports")).rstrip("/")
    run_id = run_id or new_run_id()
    i = SeasonInputs(spark, base_dir)
    exports = i.tables.score_exports if exports is None else exports
    all_scores = ex.export_scores(exports)
    quarantine = (all_scores.where(F.col("score_date").isNull())
                  .select(*SCORE_COLUMNS, F.lit("unparsable date_added").alias("reason")))
    tables = {
        "charts": ex.export_charts(exports),
        "scores": i.cut(all_scores).select(*SCORE_COLUMNS),
        "best_scores": i.cut(ex.export_best_scores(exports)).select(*SCORE_COLUMNS),
        "quarantine": quarantine,
    }
    schemas = {}
    for name, df in tables.items():
        write_season_run(df, f"{out}/{name}", run_id)
        schemas[name] = df.schema
    finish_run(spark, out, run_id, exports.select("tournament_year"))

    def stored(name: str) -> DataFrame:
        return read_latest_runs(spark, out, name, schemas[name])

    summary = (exports.groupBy(*SCOPE).agg(
        F.max_by("export_id", F.struct("exported_at", "export_id")).alias("export_id"),
        F.count(F.lit(1)).alias("n_exports")))
    counts = [
        stored("charts").groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("chart_rows")),
        stored("scores").groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("score_rows")),
        stored("best_scores").groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("best_score_rows")),
        stored("quarantine").groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("bad_dates")),
    ]
    for c in counts:
        summary = summary.join(c, SCOPE, "left")
    return summary.select(*SCOPE, "export_id", "n_exports",
                          *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                            ["chart_rows", "score_rows", "best_score_rows", "bad_dates"]])


INGEST_EXPORTS_SQL = with_inputs(
    """ne AS (SELECT player_id, tournament_year, count(*) AS n_exports FROM score_exports GROUP BY ALL)""",
    """ch AS (SELECT player_id, tournament_year, count(*) AS chart_rows FROM entries GROUP BY ALL)""",
    """sc AS (SELECT player_id, tournament_year, count(*) AS score_rows FROM scores GROUP BY ALL)""",
    """bs AS (SELECT player_id, tournament_year, count(*) AS best_score_rows FROM best GROUP BY ALL)""",
    """bd AS (SELECT player_id, tournament_year, count(*) AS bad_dates FROM x_scores
              WHERE score_date IS NULL GROUP BY ALL)""") + """
SELECT l.player_id, l.tournament_year, l.export_id, ne.n_exports,
       coalesce(ch.chart_rows, 0) AS chart_rows, coalesce(sc.score_rows, 0) AS score_rows,
       coalesce(bs.best_score_rows, 0) AS best_score_rows, coalesce(bd.bad_dates, 0) AS bad_dates
FROM latest l
JOIN ne USING (player_id, tournament_year)
LEFT JOIN ch USING (player_id, tournament_year)
LEFT JOIN sc USING (player_id, tournament_year)
LEFT JOIN bs USING (player_id, tournament_year)
LEFT JOIN bd USING (player_id, tournament_year)"""


# Chart entry field -> column of the chart catalog.
ENTRY_ATTRIBUTES = {field: name for name, field in ex.CHART_FIELDS.items() if field != "id"}
SCORE_FIELDS = {"dateAdded": "date_added", "clearType": "clear_type",
                "fantasticPlus": "fantastic_plus", "ex": "ex", "points": "points"}


def close_live_season(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn the live log into chart entries shaped like those of the exports,
    so that the export analyses can run on the season once it has ended.

    One row per player and chart with a submission; late ones are kept, as in
    the exports.  The entries are written partitioned by season, where a
    re-run replaces those of the seasons in the log, and returned as stored.
    """
    out = (out_dir or run_folder(spark, "close_live_season")).rstrip("/")
    i = SeasonInputs(spark, base_dir)
    subs = feed_submissions(i.tables.score_feed, [*SCOPE, "chart_id", *SCORE_FIELDS.values()])
    score = F.struct(*[F.col(column).alias(field) for field, column in SCORE_FIELDS.items()])
    best_first = F.struct(F.col("ex").isNull(), -F.col("ex"), F.col("date_added").isNull(),
                          "date_added", "event_id")
    entries = subs.groupBy(*SCOPE, "chart_id").agg(
        F.min_by(score, best_first).alias("topScore"),
        F.array_sort(F.collect_list(F.struct("event_id", score.alias("score")))).alias("_scores"))
    charts = i.catalog.select("tournament_year", "chart_id", *[
        F.col(column).alias(field) for field, column in ENTRY_ATTRIBUTES.items()])
    entries = entries.join(charts, ["tournament_year", "chart_id"], "left").select(
        *SCOPE, F.col("chart_id").alias("id"), *ENTRY_ATTRIBUTES, "topScore",
        F.col("_scores.score").alias("scores"))
    run_id = new_run_id()
    write_season_run(entries, f"{out}/entries", run_id)
    finish_run(spark, out, run_id, i.tables.score_feed.select("tournament_year"))
    return read_latest_runs(spark, out, "entries", entries.schema)


CLOSE_LIVE_SEASON_SQL = with_inputs(
    """s AS (SELECT *, {'dateAdded': date_added, 'clearType': clear_type, 'fantasticPlus': fantastic_plus,
                        'ex': ex_raw, 'points': points} AS score FROM feed1)""",
    """e AS (SELECT player_id, tournament_year, chart_id,
                    first(score ORDER BY ex_raw DESC NULLS LAST, date_added NULLS LAST, event_id) AS topScore,
                    list(score ORDER BY event_id) AS scores FROM s GROUP BY ALL)""") + """
SELECT player_id, tournament_year, chart_id AS id, c.points, c.playstyle, c.title, c.subtitle, c.artist,
       c.pack, c.step_artist AS stepartist, c.tech_description AS techDescription, c.difficulty,
       c.level AS meter, c.min_bpm AS minBpm, c.max_bpm AS maxBpm, c.is_no_cmod AS isNoCmod, topScore, scores
FROM e LEFT JOIN catalog_cur c USING (tournament_year, chart_id)"""


def load_json_exports(spark: SparkSession, base_dir: str, documents: str | DataFrame,
                      out_dir: str | None = None) -> DataFrame:
    """Load raw multi-line JSON export documents and report on each of them.

    ``documents`` is a folder with an ``export_id=<id>`` folder for each
    document, or a table with each one's ``export_id`` and ``text``, which
    suits large numbers of them.  Documents that are not complete JSON go to the table
    ``damaged_documents`` with their text; the others are parsed once, stored,
    and loaded by ``ingest_exports``.  A re-run with the same ``out_dir``
    replaces what earlier ones wrote.

    ``status`` is ``loaded``, ``superseded`` (a later export of the
    player-season was loaded) or ``damaged``; the row counts say what the
    document adds to each table.
    """
    out = (out_dir or run_folder(spark, "load_json_exports")).rstrip("/")
    if isinstance(documents, str):
        docs = ex.read_export_json(spark, documents, damaged_text="damaged_text")
    else:
        docs = ex.parse_export_json(documents, damaged_text="damaged_text")
    docs = write_snapshot(spark, docs, "documents", f"{out}/documents")
    damaged = write_snapshot(spark, docs.where(F.col("damaged_text").isNotNull())
                             .select("export_id", "source_file", "damaged_text"),
                             "damaged_documents", f"{out}/damaged_documents")
    complete = docs.where(F.col("damaged_text").isNull()).drop("damaged_text")
    loaded = ingest_exports(spark, base_dir, out, exports=complete)
    rows = ["chart_rows", "score_rows", "best_score_rows"]
    report = complete.select("export_id", *SCOPE).join(
        loaded.select("export_id", F.lit("loaded").alias("status"), *rows), "export_id", "left")
    report = report.withColumn("status", F.coalesce("status", F.lit("superseded")))
    return (report.unionByName(damaged.select("export_id", F.lit("damaged").alias("status")),
                               allowMissingColumns=True)
            .select("export_id", "status", *SCOPE, *[F.coalesce(c, F.lit(0)).alias(c) for c in rows]))
