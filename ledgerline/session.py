"""Spark session settings shared by every job.

The settings favour large inputs: adaptive execution re-plans joins and
partition counts from runtime sizes, skewed joins are split, and the session
time zone is pinned to UTC so that wall-clock timestamps (stored without a
zone) are never shifted.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the ledgerline jobs.

    ``master`` and ``shuffle_partitions`` are only set when given, so a
    cluster's own settings win when the job is submitted there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
        "spark.sql.timestampType": "TIMESTAMP_NTZ",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is always used as is.
    Only a local run may leave it unset: a fresh local folder is then created and
    registered. Elsewhere executors could not see each other's files, so it is an error.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    spark.conf.set(CHECKPOINT_DIR_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def materialize(df, name: str = "stage"):
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, survives the loss of any
    executor (the files are on shared storage), and, unlike a checkpointed
    RDD, gives the optimizer the real size of the data for its join choices.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
