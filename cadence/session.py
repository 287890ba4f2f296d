"""Spark session settings and shared locations the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from
# measured shuffle sizes, coalesces small partitions and splits skewed ones.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cadence",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``master`` is for local runs only."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage cuts.

    The folder the cluster names in ``spark.checkpoint.dir`` (or already set on
    the ``SparkContext``); where neither is set, ``_checkpoints`` under the
    session's warehouse location, which is shared storage as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return f"{warehouse_root(spark)}/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext`` checkpoints into the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse location, where stored tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_folder(root: str, prefix: str) -> str:
    """A fresh, never used folder name under ``root`` for one run's outputs."""
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
