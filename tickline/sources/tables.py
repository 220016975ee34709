"""Access to the parquet tables a deployment keeps in one folder, and to scratch space.

Every job takes the folder as an argument; nothing here names a fixed location.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Parquet keeps column pruning and predicate pushdown available to every plan
    built on top of the returned frame.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, that is an error: no folder of one machine can stand in for it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    raise ValueError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")


def job_location(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The fixed folder of a job over one set of tables, so that each run replaces or extends the last one's landing."""
    return f"{shared_root(spark)}/tickline/{job}-{zlib.crc32(tables_dir.rstrip('/').encode()):08x}"


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run's sink or checkpoint."""
    return f"{shared_root(spark)}/tickline/{purpose}-{uuid.uuid4().hex}"
