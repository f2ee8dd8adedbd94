"""Flattening nested season exports into chart, score and best-score tables.

An export is one document per player and season holding every chart entry
the player touched, with the entry's submissions and the site's own top
score.  A player-season may be exported more than once; the latest export
holds everything the earlier ones did, so only it is loaded.

All functions are lazy DataFrame transformations.  Nested schema pruning lets
the Parquet scan read only the struct fields a query touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.functions.columns import ex_percent, score_date
from scoreboard.sources.schemas import EXPORT_DOCUMENT

SCOPE = ["player_id", "tournament_year"]


# What identifies an export and decides which one of a player-season is the latest.
EXPORT_KEYS = T.StructType([
    T.StructField("export_id", T.LongType()), T.StructField("player_id", T.LongType()),
    T.StructField("tournament_year", T.StringType()), T.StructField("exported_at", T.TimestampType()),
])


def read_export_json(spark: SparkSession, path: str, manifest: DataFrame | None = None,
                     multi_line: bool = True, damaged_text: str | None = None) -> DataFrame:
    """Read raw JSON export documents with the declared schema.

    The export id, player, season and export time are fields of the document
    (or names of partition folders).  Files as the site saves them hold the
    charts only; ``manifest`` then supplies those four columns per file, with
    the file's name in ``file_name``.  A file that the manifest does not list
    is left out.  ``multi_line`` reads one document (or an array of them) per
    file; without it, every line is a document.  ``damaged_text`` names a
    column for the text of documents that are not valid JSON.
    """
    keys = [] if manifest is not None else EXPORT_KEYS.fields
    text = [T.StructField(damaged_text, T.StringType())] if damaged_text else []
    schema = T.StructType([*EXPORT_DOCUMENT.fields, *keys, *text])
    reader = spark.read.schema(schema).option("multiLine", multi_line)
    if damaged_text:
        reader = reader.option("columnNameOfCorruptRecord", damaged_text)
    docs = (reader.json(path)
            .withColumn("source_file", F.input_file_name()))
    if manifest is not None:
        name = F.url_decode(F.element_at(F.split("source_file", "/"), -1))
        docs = (docs.withColumn("file_name", name)
                .join(manifest.select("file_name", *EXPORT_KEYS.names), "file_name").drop("file_name"))
    return docs


def parse_export_json(documents: DataFrame, damaged_text: str) -> DataFrame:
    """Parse JSON export documents held in a table, many to a file.

    ``documents`` has the ``text`` of each document and the ``export_id`` it is
    filed under.  The columns are those of ``read_export_json``;
    ``damaged_text`` names the one for the text of documents that are not valid
    JSON.
    """
    keys = [field for field in EXPORT_KEYS.fields if field.name != "export_id"]
    schema = T.StructType([*EXPORT_DOCUMENT.fields, *keys, T.StructField(damaged_text, T.StringType())])
    parsed = documents.select("export_id", "text", F.input_file_name().alias("source_file"),
                              F.from_json("text", schema, {"columnNameOfCorruptRecord": damaged_text}).alias("document"))
    # An empty text gives no document at all.
    damaged = F.when(F.col("document").isNull(), F.col("text")).otherwise(F.col(f"document.{damaged_text}"))
    return parsed.select(*[F.col(f"document.{name}") for name in schema.names if name != damaged_text],
                         damaged.alias(damaged_text), F.col("export_id").cast("long"), "source_file")


def latest_export_ids(exports: DataFrame) -> DataFrame:
    """``export_id`` of each player-season's latest export, chosen on the four
    small key columns."""
    return (exports.select(*SCOPE, "export_id", "exported_at").groupBy(*SCOPE)
            .agg(F.max_by("export_id", F.struct("exported_at", "export_id")).alias("export_id")))


def latest_exports(exports: DataFrame) -> DataFrame:
    """Keep each player-season's latest export (latest ``exported_at``, then
    the larger ``export_id``).

    The documents are filtered by the superseded ids, a small part of all
    ids, so that the list stays small enough for a broadcast long after a list
    of the chosen ones would not, and the nested documents are not shuffled.
    """
    superseded = exports.select("export_id").join(latest_export_ids(exports), "export_id", "left_anti")
    return (exports.where(F.col("export_id").isNotNull())
            .join(superseded, "export_id", "left_anti"))


# Flat chart schema: output name -> field of a chart entry.
CHART_FIELDS = {
    "chart_id": "id", "points": "points", "playstyle": "playstyle", "title": "title",
    "subtitle": "subtitle", "artist": "artist", "pack": "pack", "step_artist": "stepartist",
    "tech_description": "techDescription", "difficulty": "difficulty", "level": "meter",
    "min_bpm": "minBpm", "max_bpm": "maxBpm", "is_no_cmod": "isNoCmod",
}


def export_charts(exports: DataFrame, fields: dict[str, str] | None = None,
                  with_position: bool = False) -> DataFrame:
    """Chart attributes of each entry (played or not) of the latest exports,
    in the flat chart schema or only the ``fields`` given.  Submissions are
    not read.  ``with_position`` adds the entry's 0-based position."""
    return _entry_fields(exports, fields or CHART_FIELDS, with_position, latest_only=True)


def _finish(df: DataFrame, keep_raw_ex: bool, strict: bool = False) -> DataFrame:
    df = (df.withColumn("ex", ex_percent("ex_raw"))
          .withColumn("score_date", score_date("date_added", strict)))
    return df if keep_raw_ex else df.drop("ex_raw")


def _entry_fields(exports: DataFrame, fields: dict[str, str], with_position: bool,
                  latest_only: bool) -> DataFrame:
    """Explode chart entries keeping only ``fields`` (output name -> entry
    field).

    Each field is projected as an array (``charts.<field>``) right on the
    scan, before the latest-export filter, so nested schema pruning reads
    just those fields of the documents; the arrays are then zipped and
    exploded together.  With the entries of all exports comes ``export_id``.
    """
    scope = SCOPE if latest_only else [*SCOPE, "export_id"]
    keys = [c for c in ["export_id", *SCOPE, "exported_at"] if c in exports.columns]
    arrays = exports.select(*keys,
                            *[F.col(f"charts.{src}").alias(dst) for dst, src in fields.items()])
    if latest_only:
        arrays = latest_exports(arrays)
    zipped = F.arrays_zip(*[F.col(dst) for dst in fields])
    if with_position:
        exploded = arrays.select(*scope, F.posexplode(zipped).alias("entry_pos", "z"))
        return exploded.select(*scope, "entry_pos", "z.*")
    return arrays.select(*scope, F.explode(zipped).alias("z")).select(*scope, "z.*")


def export_scores(exports: DataFrame, entry_cols: dict[str, str] | None = None,
                  keep_raw_ex: bool = False, with_position: bool = False,
                  latest_only: bool = True, strict: bool = False) -> DataFrame:
    """Every submission of every chart entry of the latest exports (all
    exports, with ``export_id``, for ``latest_only=False``): one row each,
    repeats kept.

    ``entry_cols`` maps output names to chart-entry fields to carry along
    (e.g. ``{"level": "meter"}``).  Entries with NULL or empty ``scores``
    give no rows.  ``with_position`` adds the entry's 0-based position.
    A malformed ``dateAdded`` gives a NULL ``score_date``; with
    ``strict=True`` it fails the job instead.
    """
    entry_cols = {"chart_id": "id", **(entry_cols or {})}
    scope = SCOPE if latest_only else [*SCOPE, "export_id"]
    pos = ["entry_pos"] if with_position else []
    entries = _entry_fields(exports, {**entry_cols, "_scores": "scores"}, with_position,
                            latest_only)
    flat = entries.select(*scope, *pos, *entry_cols, F.explode("_scores").alias("s"))
    s = F.col("s")
    flat = flat.select(*scope, *pos, *entry_cols,
                       s["dateAdded"].alias("date_added"),
                       s["clearType"].alias("clear_type"),
                       s["fantasticPlus"].alias("fantastic_plus"),
                       s["ex"].alias("ex_raw"), s["points"].alias("points"))
    return _finish(flat, keep_raw_ex, strict)


def export_best_scores(exports: DataFrame, entry_cols: dict[str, str] | None = None,
                       keep_raw_ex: bool = False, latest_only: bool = True,
                       strict: bool = False) -> DataFrame:
    """The site's own top score of each chart entry, taken as given.

    Entries without a top score or without its EX are dropped.
    """
    entry_cols = {"chart_id": "id", **(entry_cols or {})}
    scope = SCOPE if latest_only else [*SCOPE, "export_id"]
    entries = _entry_fields(exports, {**entry_cols, "_top": "topScore"}, False, latest_only)
    t = F.col("_top")
    flat = (entries.where(t.isNotNull() & t["ex"].isNotNull())
            .select(*scope, *entry_cols,
                    t["dateAdded"].alias("date_added"),
                    t["clearType"].alias("clear_type"),
                    t["fantasticPlus"].alias("fantastic_plus"),
                    t["ex"].alias("ex_raw"), t["points"].alias("points")))
    return _finish(flat, keep_raw_ex, strict)
