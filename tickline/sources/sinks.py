"""Sinks: CSV landings, date-partitioned landings, whole-location snapshots,
result tables and message topics.

Every write is one Spark write: tasks write their own parts and the commit
protocol publishes them together, so a failed or retried task never leaves a
half-written landing behind.
"""

from __future__ import annotations

from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickline.schemas import BAR_COLUMNS, DAILY_BAR_SCHEMA

SNAPSHOT_SCHEMA = StructType([*DAILY_BAR_SCHEMA.fields, StructField("month", DateType())])


def write_bars_csv(bars: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write bars as a folder of headered CSV parts in the fixed column order, no index column."""
    (
        bars.select(*BAR_COLUMNS)
        .write.mode(mode)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def land_session(bars: DataFrame, path: str, partition_col: str = "session_date", format: str = "parquet", dates=()) -> dict:
    """Land bars under one partition per session date, and return the number of bars landed of each of ``dates``.

    ``dates`` names sessions that this landing answers for; one without bars is left empty.

    Dynamic partition overwrite replaces exactly the dates present in ``bars``
    and leaves every other date untouched, so re-landing a date is idempotent.
    Bars are gathered by date before they are written, which gives few files per
    date; a large date is split over several tasks. They are counted while they are written, so ``bars`` is computed once.
    """
    landed = Observation()
    counts = [F.count_if(F.col(partition_col) == F.lit(d)).alias(str(d)) for d in dates]
    (
        bars.observe(landed, F.count(F.lit(1)).alias("all"), *counts)
        .hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(format)
        .save(path)
    )
    found = _counted(landed, dates)
    empty = [d for d, n in found.items() if not n]
    if empty:
        stored = read_landing(bars.sparkSession, path, bars.schema, format)
        for row in stored.where(F.col(partition_col).isin(empty)).select(partition_col).distinct().collect():
            bars.drop(partition_col).limit(0).write.mode("overwrite").format(format).save(f"{path}/{partition_col}={row[0]}")
    return found


def land_snapshot(bars: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace the whole rolling history at one fixed location.

    A static overwrite: the location afterwards holds exactly ``bars``; an empty
    frame leaves it empty.
    """
    bars.select(*BAR_COLUMNS).write.mode("overwrite").format(format).save(path)


def land_bucketed_snapshot(bars: DataFrame, table: str, path: str, buckets: int = 64) -> None:
    """Replace the whole history in a named table whose files are dealt out by ticker.

    Work per ticker over such a table, like the screen, needs no shuffle.
    """
    dealt = bars.select(*BAR_COLUMNS).repartition(buckets, "ticker")
    dealt.write.mode("overwrite").bucketBy(buckets, "ticker").sortBy("ticker", "time").option("path", path).saveAsTable(table)


def roll_snapshot(path: str, new_bars: DataFrame, start, after, until) -> None:
    """Bring a snapshot that is partitioned by ``month`` up to date in place.

    It loses the bars dated before ``start``, and those after ``after`` up to ``until`` are replaced by ``new_bars``. Months that
    hold neither aren't read or written. Bars without a date are dropped.
    """
    spark = new_bars.sparkSession
    stored = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
    month = F.trunc("time", "month")
    held = {r[0] for r in stored.select("month").distinct().collect()}
    old = {m for m in held if m is None or m < start}
    changed = {m for m in old if m and m >= start.replace(day=1)}
    changed |= {m for m in held if m and after.replace(day=1) <= m <= until}
    kept = stored.where(F.col("month").isin(list(changed)) & (F.col("time") >= F.lit(start)) & ((F.col("time") <= F.lit(after)) | (F.col("time") > F.lit(until))))
    fresh = new_bars.where((F.col("time") > F.lit(after)) & (F.col("time") <= F.lit(until)) & (F.col("time") >= F.lit(start))).withColumn("month", month)
    rows = kept.unionByName(fresh).select(*SNAPSHOT_SCHEMA.names)
    filled = {m for m, n in _land_months(rows, path, sorted(changed | _months(max(after, start), until))).items() if n}
    for gone in (old | changed) - filled:
        name = "__HIVE_DEFAULT_PARTITION__" if gone is None else gone
        rows.drop("month").limit(0).write.mode("overwrite").parquet(f"{path}/month={name}")


def _months(first, last) -> set:
    """The first days of the months from ``first`` to ``last``."""
    return {date(k // 12, k % 12 + 1, 1) for k in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)}


def _land_months(rows: DataFrame, path: str, months: list) -> dict:
    landed = Observation()
    counts = [F.count_if(F.col("month") == F.lit(m)).alias(str(m)) for m in months]
    observed = rows.observe(landed, F.count(F.lit(1)).alias("all"), *counts)
    observed.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    return _counted(landed, months)


def _counted(observation: Observation, dates) -> dict:
    """Counts gathered by a write under the names of ``dates``; Spark gathers none of a frame that it can tell is empty."""
    try:
        found = observation.get
    except Py4JJavaError:
        found = {}
    return {d: found.get(str(d), 0) for d in dates}


def overwrite_table(df: DataFrame, table: str, format: str = "parquet", path: str | None = None, **options) -> None:
    """Replace a named result table wholesale in the chosen format.

    ``path`` makes it an external table at that location. A smaller or empty
    result leaves no old rows behind.
    """
    writer = df.write.format(format).mode("overwrite").options(**options)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def save_result(df: DataFrame, format: str, **options) -> None:
    """Replace what a connector's target holds; every option goes to the connector as it is.

    No catalog table is registered. A smaller or empty result leaves no old rows behind.
    """
    df.write.format(format).mode("overwrite").options(**options).save()


def publish_quotes(messages: DataFrame, format: str = "kafka", **options) -> None:
    """Append one unkeyed message per row (its ``value`` bytes) to a topic or folder.

    With ``format='kafka'`` pass ``kafka.bootstrap.servers`` and ``topic``; with a
    file format pass ``path``. Nothing already published is overwritten.
    """
    messages.select("value").write.format(format).mode("append").options(**options).save()


def read_topic(spark: SparkSession, format: str = "kafka", **options) -> DataFrame:
    """The messages of a topic or folder as a ``value`` column; takes the options that ``publish_quotes`` does."""
    if format == "kafka":
        options = {("subscribe" if k == "topic" else k): v for k, v in options.items()}
    try:
        return spark.read.format(format).options(**options).schema("value binary").load() if "path" in options else spark.read.format(format).options(**options).load().select("value")
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], "value binary")


def read_landing(spark: SparkSession, path: str, schema=None, format: str = "parquet") -> DataFrame:
    """Read a landing back; ``schema`` keeps an emptied location readable."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
