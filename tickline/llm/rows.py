"""Numbers for rows, so that operators can find a row again whatever its doc_id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.sources.tables import fresh_location


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column has it."""
    while name in frame.columns:
        name += "_"
    return name


def numbered(documents: DataFrame) -> tuple[DataFrame, str]:
    """The same rows with a unique number each, and that column's name.

    They are written to the shared folder, so that every later read finds the same numbers.
    """
    name, spark = free_name(documents, "row_number"), documents.sparkSession
    rows = documents.withColumn(name, F.monotonically_increasing_id())
    path = fresh_location(spark, "numbered-rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), name
