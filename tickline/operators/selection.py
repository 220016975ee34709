"""Date cuts, symbol restriction and extract coverage."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.times import date_literal


def trailing_range(df: DataFrame, as_of, days: int = 360, time_col: str = "time") -> DataFrame:
    """Rows whose date lies in ``[as_of - days, as_of]``, both ends included."""
    as_of = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = as_of - _dt.timedelta(days=days)
    t = F.to_date(F.col(time_col))
    return df.where((t >= date_literal(start)) & (t <= date_literal(as_of)))


def single_session(df: DataFrame, session_date, time_col: str = "time") -> DataFrame:
    """Rows of one session date."""
    return trailing_range(df, session_date, 0, time_col)


def months_back(as_of, months: int) -> _dt.date:
    """``as_of`` moved back by calendar months, clamped to the month's last day."""
    as_of = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    y, m = divmod(as_of.year * 12 + (as_of.month - 1) - months, 12)
    m += 1
    for day in range(as_of.day, 0, -1):
        try:
            return _dt.date(y, m, day)
        except ValueError:
            continue
    raise ValueError("unreachable")


def restrict_to_symbols(df: DataFrame, symbols: DataFrame, ticker_col: str = "ticker") -> DataFrame:
    """Rows whose ticker equals a listed symbol exactly; multiplicity is kept.

    A left semi join: a symbol listed twice never multiplies rows.
    """
    syms = symbols.select(F.col("ticker").alias("_sym")).distinct()
    return df.join(syms, F.col(ticker_col) == F.col("_sym"), "left_semi")


def missing_symbols(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed symbols with no row in ``bars``."""
    present = bars.select("ticker").distinct()
    return symbols.select("ticker").distinct().join(present, "ticker", "left_anti")


def ingest_coverage(symbols: DataFrame, rows: DataFrame) -> DataFrame:
    """One row: symbols requested, loaded and missing, rows loaded and rows outside the list."""
    per_ticker = rows.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    listed = symbols.select("ticker").distinct().withColumn("listed", F.lit(True))
    both = per_ticker.join(listed, "ticker", "full_outer")
    return both.agg(
        F.count_if(F.col("listed")).alias("requested"),
        F.count_if(F.col("listed") & F.col("n").isNotNull()).alias("loaded"),
        F.count_if(F.col("listed") & F.col("n").isNull()).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("listed"), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(F.col("listed").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_outside"),
    )


def union_batches(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name of per-source extracts; duplicates are kept.

    For many files of one layout, read them in one multi-path scan instead of
    unioning one frame per file.
    """
    if not frames:
        raise ValueError("union_batches needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def preview(df: DataFrame, n: int = 20, order_by=("ticker", "time")) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, NULLs first), so a preview can be checked.

    Planned as a distributed top-k: each task keeps its own first ``n``.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def sql_over_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run one SQL statement over frames by the names given here.

    The names hold for this statement alone: ``{name}`` in it stands for the frame, and
    no view outlives the call that another caller could replace.
    """
    return spark.sql(sql, **tables)
