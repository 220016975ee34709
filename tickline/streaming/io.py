"""Stream sources and exactly-once tables for Structured Streaming jobs.

Logs are written by ``foreachBatch``: each micro-batch writes its rows
to its own ``batch_id=<n>`` folder with overwrite, so a batch replayed after a
failure or restart replaces its own output instead of adding to it. Tables that hold a state are built again, in full or for the
days that a batch touches, so results never depend on how the stream was cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

BATCH_COL = "batch_id"


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame over parquet files: a folder, or one file in its folder.

    The schema is taken from the current files once, so later files must match it.
    A file stream watches folders, so a single file is streamed as its folder
    filtered to that file name.
    """
    current = spark.read.parquet(path)
    reader = spark.readStream.schema(current.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = current.inputFiles()
    is_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))
    if not is_file:
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def table_replacer(path: str):
    """A ``foreachBatch`` function for queries in complete mode: the table at ``path`` always holds the whole result.

    For results with few rows, such as one per ticker. A replayed batch writes the same table again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def store_by_month(rows: DataFrame, store: str, batch_id: int, day: str) -> list[date]:
    """Write a batch's rows under the month of ``day``, few files to a month, and return the days in it."""
    own = f"{store}/{BATCH_COL}={batch_id}"
    rows.withColumn("month", F.trunc(day, "month")).hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(own)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(own)
    return [r[0] for r in stored.where(F.col(day).isNotNull()).select(day).distinct().collect()]


def stored_days(spark: SparkSession, store: str, schema: StructType, day: str, days: Iterable[date]) -> DataFrame:
    """All stored rows of the given days; only their months are read. ``store`` may hold batches or one table."""
    full = StructType([*schema.fields, StructField("month", DateType())])
    months = sorted({d.replace(day=1) for d in days})
    return read_table_or_empty(spark, store, full).where(F.col("month").isin(months) & F.col(day).isin(list(days))).drop("month")


def day_rebuilder(store: str, table: str, day: str, partition: str, build: Callable[[DataFrame], DataFrame], also: Iterable[date] = ()):
    """A ``foreachBatch`` function that keeps a table equal to ``build`` of all rows, where each date of column ``partition`` depends on one ``day``.

    Each batch's rows are stored. Then the days in the batch, and those in ``also``, are read from the store and built again. The
    table is partitioned by month; its other days are kept as they are. A replayed batch replaces its own rows first,
    so nothing is lost or doubled after a restart.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = list({*store_by_month(batch, store, batch_id, day), *also})
        if not days:
            return
        built = build(stored_days(spark, store, batch.schema, day, days).drop(day))
        months = sorted({d.replace(day=1) for d in days})
        full = StructType([*built.schema.fields, StructField("month", DateType())])
        others = read_table_or_empty(spark, table, full).where(F.col("month").isin(months) & ~F.col(partition).isin(days))
        rows = built.withColumn("month", F.trunc(partition, "month")).unionByName(others)
        rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table)

    return write


def read_table_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A parquet table, or no rows before anything was written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a batch log with their ``batch_id``; empty before the first batch lands."""
    full = StructType(schema.fields + [StructField(BATCH_COL, LongType(), True)])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


def run_available(query_builder, checkpoint: str):
    """Start ``query_builder`` (a DataStreamWriter) with ``checkpoint`` and drain what is available."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
