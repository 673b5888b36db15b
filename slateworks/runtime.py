"""Shared folders of a run.

Jobs that write intermediate or output tables do so under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never under a
machine-local temporary folder, so that any executor can read them back and a
lost executor does not lose them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session's configuration."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/slateworks-runs/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new run folder and read back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
