"""Session helpers: the shared checkpoint folder and lineage cuts.

Intermediate results that several branches of one plan must see identically
(ranking buckets, for example) are checkpointed to the folder the cluster names
in ``spark.checkpoint.dir``, which is shared storage that survives the loss of
an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if current is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; ranking and runs need it")
    return configured or current


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the shared checkpoint folder, unique to this call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/orderlens-{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a DataFrame reading it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
