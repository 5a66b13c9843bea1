"""Session settings and the shared working folder.

Jobs that cut lineage or materialise intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
shared storage (HDFS, S3, ...) so that a lost executor's work survives.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package expects.  Adaptive execution re-plans joins
# at runtime: it turns a shuffle join into a broadcast when the measured side
# is small and splits skewed partitions (a hot voyage, vessel or origin) into
# several tasks.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for scripts and local runs."""
    builder = SparkSession.builder.master(master).appName("drydock")
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local runs.

    On a cluster the folder must be configured (``spark.checkpoint.dir``);
    a machine-local folder would not survive the loss of the node holding
    it, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    found = checkpoint_dir(spark)
    if found:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running drydock jobs")
    local = tempfile.mkdtemp(prefix="drydock-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint folder; ``parts`` name it."""
    base = ensure_checkpoint_dir(spark)
    return "/".join([base, "drydock", *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return work_folder(spark, *parts, uuid.uuid4().hex)
