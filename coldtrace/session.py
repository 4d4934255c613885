"""Session-level helpers: the shared checkpoint folder and lineage cuts.

Intermediate results that several branches of a job read are written once to the shared
folder the cluster names in ``spark.checkpoint.dir``. That cuts lineage, so a lost executor
costs a re-read instead of recomputing windows and shuffles.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A single-process ``local`` session without one gets a fresh temporary folder. On a cluster
    the setting is required, because executors do not share local disks.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        value = tempfile.mkdtemp(prefix="coldtrace-")
    spark.sparkContext.setCheckpointDir(value)
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for tables a job writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Smaller than a checkpoint, and later reads prune columns and push filters down.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
