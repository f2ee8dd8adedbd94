"""Spark session and shared-folder helpers.

Every job runs on an ordinary SparkSession.  The helpers here only pick sane
defaults for local runs and locate the shared folder that the cluster names in
``spark.checkpoint.dir``; jobs write intermediate and output tables there so
that lineage can be cut and lost executors do not force recomputation from
the raw exports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "scoreboard",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so that joins against small dimension tables become
    broadcasts only after their runtime size is known, skewed shuffle
    partitions are split, and small partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and write their tables under it, so on a cluster it
    must be a folder every executor can reach; it is never replaced by a
    machine-local one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise ValueError(f"set {CHECKPOINT_CONF} to a shared folder (or pass out_dir)")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
