"""Writing job outputs as Parquet tables.

Two layouts are used:

* ``write_snapshot`` / ``read_snapshot`` hold one table that each run replaces
  as a whole.  The writer returns the stored rows, which also cuts the lineage
  for downstream steps.
* ``write_season_run`` / ``read_latest_runs`` hold tables that a run replaces
  for the seasons it covered.

Nothing is deleted: every run adds a ``run=<id>`` partition.  When all of its
tables are written, ``finish_run`` records the run and its seasons, and readers
follow that record.  A run that stops half-way is therefore never read, and a
run that found no rows for a season replaces the earlier ones all the same.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.session import run_folder

# Folder of the completed runs' record.  Spark skips names with an underscore
# when it reads the table around it.
FINISHED = "_finished"


def new_run_id() -> str:
    """Sortable, unique run id: UTC time then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:6]}"


RUN = T.StructField("run", T.StringType())


def finish_run(spark: SparkSession, out_dir: str, run_id: str,
               seasons: DataFrame | None = None) -> None:
    """Record a completed run and the seasons it covered (none: the whole table)."""
    covered = seasons if seasons is not None else spark.range(1).select(
        F.lit(None).cast("string").alias("tournament_year"))
    (covered.select("tournament_year").distinct().withColumn("run", F.lit(run_id))
     .coalesce(1).write.mode("append").parquet(f"{out_dir}/{FINISHED}"))


def finished_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each season's latest completed run: one row per season."""
    schema = T.StructType([T.StructField("tournament_year", T.StringType()), RUN])
    return (spark.read.schema(schema).parquet(f"{out_dir}/{FINISHED}/*.parquet")
            .groupBy("tournament_year").agg(F.max("run").alias("run")))


def _read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, RUN])).parquet(path)


def write_snapshot(spark: SparkSession, df: DataFrame, name: str,
                   out_dir: str | None = None,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table's new content and return it as stored.

    Without ``out_dir`` the table gets a new folder under the shared one.
    """
    target, run_id = (out_dir or run_folder(spark, name)).rstrip("/"), new_run_id()
    (df.withColumn("run", F.lit(run_id)).write.mode("append")
     .partitionBy(*(partition_by or []), "run").parquet(target))
    finish_run(spark, target, run_id)
    return _read_runs(spark, target, df.schema).where(F.col("run") == run_id).select(*df.columns)


def read_snapshot(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """The table as its latest completed run left it."""
    out_dir = out_dir.rstrip("/")
    latest = finished_runs(spark, out_dir).select("run")
    return (_read_runs(spark, out_dir, schema)
            .join(F.broadcast(latest), "run", "left_semi").select(*schema.names))


def write_season_run(df: DataFrame, path: str, run_id: str,
                     season_col: str = "tournament_year") -> None:
    """Append this run's rows under ``<season>/run=<run_id>``."""
    (df.withColumn("run", F.lit(run_id)).write.mode("append")
     .partitionBy(season_col, "run").parquet(path))


def read_latest_runs(spark: SparkSession, out_dir: str, name: str, schema: T.StructType,
                     season_col: str = "tournament_year") -> DataFrame:
    """Table ``name`` of ``out_dir``: each season's rows from its latest completed run."""
    latest = finished_runs(spark, out_dir).withColumnRenamed("tournament_year", season_col)
    return (_read_runs(spark, f"{out_dir}/{name}", schema)
            .join(F.broadcast(latest), [season_col, "run"], "left_semi").select(*schema.names))
