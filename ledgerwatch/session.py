"""The shared work folder of a session.

Jobs that write intermediate tables or outputs without an explicit location
put them under the folder the cluster names in ``spark.checkpoint.dir``; that
folder is shared by all executors, unlike a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/ledgerwatch/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    The result has no lineage to recompute when executors are lost, and fresh
    size statistics, which a checkpoint would carry over from its input.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
