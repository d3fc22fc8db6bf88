"""Session helpers: settings the jobs expect, and the shared work folder.

Jobs never pick a machine-local folder on their own.  Intermediate tables and
checkpoints go under the folder the cluster names in ``spark.checkpoint.dir``
(read from the session); only tests and local runs set one when it is unset.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", app_name: str = "tillpoint", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are written for (UTC, AQE, no UI)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when unset."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: the jobs keep checkpoints and intermediate "
            "tables in that shared folder"
        )
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "work", f"{label}-{uuid.uuid4().hex[:12]}")


def state_dir(spark: SparkSession, source_dir: str, label: str) -> str:
    """The folder of what a job remembers about a source from one run to the next."""
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "state", source, label)
