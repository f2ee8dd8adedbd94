"""Keyed tables maintained by streaming jobs, without deleting anything.

A streaming aggregation in update mode emits, per micro-batch, the rows
whose value changed.  ``merge_batch`` appends them tagged with the batch id;
``read_current`` takes the newest row per key.  Together they merge (upsert)
every update into the table.  A micro-batch that is replayed after a failure
is recomputed from the same offsets and the same state version, so it
writes identical rows with the same batch id, which ``read_current``
collapses: the table neither loses nor double counts an update.

Every tenth micro-batch starts a new ``span`` folder with the table's current
rows in it.  Readers use the newest span only, so what a micro-batch reads is
the table and at most ten batches of changes, however long the job has run.

``write_version`` / ``read_latest_version`` publish a whole derived table
(e.g. standings) per batch; readers take the newest committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
SPAN = "span"
SPAN_BATCHES = 10


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make an empty table partitioned by micro-batch, unless it exists."""
    (spark.createDataFrame([], with_batch(schema)).write.mode("ignore")
     .partitionBy(BATCH).parquet(path))


def append_once(spark: SparkSession, df: DataFrame, path: str, batch_id: int, key: str | list[str]) -> None:
    """Append a micro-batch's rows, each ``key`` once even if the batch is replayed:
    what an interrupted attempt has already stored is left out."""
    stored = (spark.read.schema(with_batch(df.schema)).parquet(path)
              .where(F.col(BATCH) == batch_id).select(key))
    (df.join(stored, key, "left_anti").withColumn(BATCH, F.lit(batch_id).cast("long"))
     .write.mode("append").partitionBy(BATCH).parquet(path))


def merge_batch(spark: SparkSession, df: DataFrame, path: str, batch_id: int, keys: list[str],
                partition_by: list[str] | None = None) -> None:
    """Merge a micro-batch's changed rows into the table keyed by ``keys``."""
    span = batch_id // SPAN_BATCHES
    rows = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if span and batch_id % SPAN_BATCHES == 0:
        current = read_current(spark, path, df.schema, keys, span=span - 1)
        rows = rows.unionByName(current.withColumn(BATCH, F.lit(batch_id - 1).cast("long")))
    (rows.withColumn(SPAN, F.lit(span)).write.mode("append")
     .partitionBy(SPAN, *(partition_by or [])).parquet(path))


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])


def read_current(spark: SparkSession, path: str, schema: T.StructType,
                 keys: list[str], touched_partitions: DataFrame | None = None,
                 touched_keys: DataFrame | None = None,
                 partitions: list[T.StructField] | None = None,
                 span: int | None = None) -> DataFrame:
    """Newest row per key (partially aggregated ``max_by`` on the batch id).

    ``touched_partitions`` holds the partition values a micro-batch touched.
    Their number is bounded by construction (seasons x player buckets, or
    seasons x play days), so they are fetched and turned into a partition
    filter: the scan lists and reads only those partitions.
    ``touched_keys`` further limits the rows to the keys the batch touched
    (a semi-join planned by AQE; it grows with the batch).  ``partitions``
    lists partition columns that are not part of ``schema``.  ``span`` is the
    span to read, by default the newest.
    """
    full = T.StructType([*with_batch(schema).fields, *(partitions or []),
                         T.StructField(SPAN, T.IntegerType())])
    df = spark.read.schema(full).parquet(path)
    if span is None:
        df = df.join(F.broadcast(df.agg(F.max(SPAN).alias(SPAN))), SPAN, "left_semi")
    else:
        df = df.where(F.col(SPAN) == span)
    if touched_partitions is not None:
        df = df.where(partition_filter(touched_partitions))
    if touched_keys is not None:
        df = df.join(touched_keys, touched_keys.columns, "left_semi")
    values = [c for c in schema.names if c not in keys]
    out = df.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
    return out.select(*keys, "_v.*").select(*schema.names)


def partition_filter(values: DataFrame) -> F.Column:
    """``(c1 = v1 AND c2 IN (...)) OR ...`` for a small table of partition values."""
    cols = values.columns
    groups: dict[tuple, list] = {}
    for row in values.distinct().collect():
        groups.setdefault(tuple(row[c] for c in cols[:-1]), []).append(row[cols[-1]])
    cond = F.lit(False)
    for head, tails in groups.items():
        part = F.col(cols[-1]).isin(tails)
        for c, v in zip(cols[:-1], head):
            part = part & (F.col(c) == F.lit(v))
        cond = cond | part
    return cond


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Publish ``df`` as version ``batch_id`` of a derived table."""
    df.write.mode("append").parquet(f"{path}/{BATCH}={batch_id}")


def read_version(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The table as micro-batch ``batch_id`` published it (empty if there was none)."""
    return (spark.read.schema(with_batch(schema)).parquet(path)
            .where(F.col(BATCH) == batch_id).select(*schema.names).distinct())


def read_latest_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.schema(with_batch(schema)).parquet(path)
    newest = df.agg(F.max(BATCH).alias(BATCH))
    return df.join(F.broadcast(newest), BATCH, "left_semi").select(*schema.names).distinct()


def player_bucket(buckets: int = 16) -> F.Column:
    """Hash bucket of ``player_id``: a partition column for player-keyed logs."""
    return F.pmod(F.xxhash64("player_id"), F.lit(buckets)).cast("int")


BUCKET_FIELD = T.StructField("player_bucket", T.IntegerType())
