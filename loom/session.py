"""Session construction and the shared scratch location for stage tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from loom.sources import fs

# Settings every job in this package relies on: adaptive execution re-plans
# joins and coalesces shuffle partitions from runtime sizes, splits skewed join
# partitions, and timestamps are rendered in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "loom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the package defaults.

    On a cluster leave ``master`` unset so spark-submit decides it, and size
    ``shuffle_partitions`` so one shuffle partition holds roughly 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for stage tables and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and
    Spark runs in local mode does this fall back to a fresh local folder, which
    it also registers as the checkpoint folder. The result names its file system,
    so that code which does not ask Spark finds the same folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (HDFS, S3, a shared mount)")
        root = tempfile.mkdtemp(prefix="loom-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return fs.qualified(spark, root).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the scratch root for one run of ``purpose``."""
    return f"{scratch_root(spark)}/loom/{purpose}-{uuid.uuid4().hex[:12]}"
