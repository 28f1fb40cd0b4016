"""Spark session settings for the retail jobs.

The jobs are plain DataFrame plans, so most tuning is left to Catalyst and
adaptive query execution: AQE coalesces small shuffle partitions, splits
skewed join partitions (one customer or product may hold a large share of
all lines) and turns a sort-merge join into a broadcast join only when the
measured size of a side is under the broadcast threshold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; a cluster's own values win where they are set.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "basketry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for materialised intermediates.

    This is ``spark.checkpoint.dir`` as the session names it, or, where that
    is unset, a folder in the SQL warehouse, which a cluster shares too. Jobs
    write their scratch tables and reliable checkpoints below it, never to a
    machine-local folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    folder = folder.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/basketry/{purpose}/{uuid.uuid4().hex}"
