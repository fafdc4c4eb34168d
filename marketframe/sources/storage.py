"""Where jobs write their tables.

Jobs write results, and cut long lineages, into the shared folder the cluster
names in ``spark.checkpoint.dir``.  Every call gets a fresh sub-folder, so two
runs never write into each other's output and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared folder for job output: set spark.checkpoint.dir, "
            "or pass an explicit output path"
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/marketframe/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns the table read back.

    Reading back the written files cuts the lineage: later actions scan the
    table instead of recomputing the plan that produced it.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_result(df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Writes a job's result table to ``out`` (or a fresh folder) and reads it back."""
    path = out or fresh_path(df.sparkSession, name)
    return write_table(df, path)
