"""Session helpers: the shared work folder and materialisation points.

Intermediate tables are cut from their lineage with a reliable ``checkpoint()``
into the folder the cluster names in ``spark.checkpoint.dir``, so a lost
executor never forces a recomputation from the raw export.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` when the session names one.  Only a local
    session without the setting gets a fresh scratch folder of its own; a
    cluster session without it is an error, since a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="paddock-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    root = checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "work", *parts, uuid.uuid4().hex])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write a wide ``df`` as Parquet below the shared checkpoint folder and continue from the copy.

    The copy takes a fraction of a checkpoint's space, and later steps read only the columns that they need.
    """
    path = work_path(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
