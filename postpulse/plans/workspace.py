"""Shared working folder for tables and models that jobs write.

Jobs that store intermediate tables, predictions or models write them under
the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage visible to every executor. The folder is read from the
session; on a cluster this library never picks a machine-local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    When neither is set and the session runs in local mode (one machine, so
    local disk is the shared storage), a fresh folder is made and registered
    as the checkpoint folder; on a cluster an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before running jobs "
            "that store tables or models"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/postpulse/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh job folder and read it back.

    Cuts the lineage like ``checkpoint()``, but computes the input only once
    (an eager checkpoint of an uncached frame computes it twice).
    """
    path = job_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
