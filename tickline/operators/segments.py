"""Mergeable summaries of stretches of a ticker's bars.

A segment keeps what the steady-growth screen needs of a week's bars: the first and last close, the largest
move between them, the least volume, and whether a date has two different bars. Segments merge in order: the one thing that two
neighbours lack is the move from the last close of one to the first close of the next. So a long window is screened from a
few dozen summaries per ticker, and a bar that arrives late changes one of them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.moves import abs_pct_move
from tickline.operators.screen import previous_close

#: Place of bars without a time: before all dated ones.
UNDATED = -(2**31)
SEGMENT_COLUMNS = [
    "n_bars", "first_close", "last_close", "last_base", "last_future", "last_time", "max_diff_close", "min_volume", "conflict",
]


def week_of(time) -> Column:
    """The Friday that ends a date's week, Saturday to Friday; NULL for no date."""
    return F.date_add(time, F.pmod(6 - F.dayofweek(time), F.lit(7)).cast("int"))


def _summary(bars: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key from bars with ``order``, ``lag_close``, ``joined`` (whether the bar before is in the same segment)."""
    move = F.when(F.col("joined"), abs_pct_move("close", "lag_close"))
    return bars.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.min_by("close", "order").alias("first_close"),
        F.max_by("close", "order").alias("last_close"),
        F.max_by("base", "order").alias("last_base"),
        F.max_by("future", "order").alias("last_future"),
        F.max("time").alias("last_time"),
        F.max(move).alias("max_diff_close"),
        F.min("volume").alias("min_volume"),
        F.max("conflict").alias("conflict"),
    )


def weekly_segments(collapsed: DataFrame, head_days: int | None = None, horizon: int | None = None) -> DataFrame:
    """ticker, week, ``head`` and the summary of every ticker and week, from bars collapsed per ticker and time.

    With ``head_days``, each week also gets a summary of only its dates up to that many days before its end, marked as ``head``: a window that
    isn't a whole number of weeks begins with one. ``last_base`` is the last close and ``last_future`` the close ``horizon`` dates
    after it; both are NULL if that date's bars differ in close. Bars without a time form a segment of their own.
    """
    by_time = Window.partitionBy("ticker").orderBy(F.col("time").asc_nulls_first())
    sound = F.when(~F.col("close_conflict"), F.col("close"))
    future = F.lead("base", horizon).over(by_time) if horizon else F.lit(None).cast("double")
    bars = (
        collapsed.withColumns({
            "lag_close": previous_close(), "lag_time": F.lag("time").over(by_time), "base": sound,
            "week": week_of(F.col("time")), "order": F.coalesce(F.unix_date("time"), F.lit(UNDATED)),
        })
        .withColumn("future", future)
        .withColumn("joined", F.coalesce(week_of(F.col("lag_time")) == F.col("week"), F.lit(False)))
    )
    whole = _summary(bars.withColumn("head", F.lit(False)), ["ticker", "week", "head"])
    if head_days is None:
        return whole
    begin = F.date_sub("week", head_days)
    both = F.when(F.col("time") >= begin, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    copied = bars.withColumn("head", F.explode(both)).withColumn("joined", F.col("joined") & (~F.col("head") | (F.col("lag_time") >= begin)))
    return _summary(copied, ["ticker", "week", "head"])


def merged_segments(segments: DataFrame, keys=("ticker",)) -> DataFrame:
    """Join the segments of each key in the order of their weeks; the result has the screen's feature columns."""
    order = F.coalesce(F.unix_date("week"), F.lit(UNDATED))
    ordered = segments.withColumn("order", order)
    before = F.lag("last_close").over(Window.partitionBy(*keys).orderBy("order"))
    between = ordered.withColumn("between", abs_pct_move("first_close", before))
    merged = between.groupBy(*keys).agg(
        F.sum("n_bars").alias("n_bars"),
        F.min_by("first_close", "order").alias("first_close"),
        F.max_by("last_close", "order").alias("last_close"),
        F.max_by("last_base", "order").alias("base"),
        F.max_by("last_future", "order").alias("future"),
        F.max("last_time").alias("last_time"),
        F.max(F.greatest("max_diff_close", "between")).alias("max_diff_close"),
        F.min("min_volume").alias("min_volume"),
        F.max("conflict").alias("ticker_conflict"),
    )
    return merged.withColumn("trending", F.col("last_close") - F.col("first_close"))


def windows_as_of(collapsed: DataFrame, as_ofs: list[_dt.date], days: int = 360, horizon: int | None = None) -> DataFrame:
    """The screen's features for every ticker and window ``[as_of - days, as_of]``; ``as_ofs`` are Fridays in a row.

    Each weekly summary is copied to the windows that hold it, instead of each bar.
    """
    if not as_ofs:
        return merged_segments(weekly_segments(collapsed.where(F.lit(False))).withColumn("as_of", F.col("week")), ("as_of", "ticker"))
    first, last = min(as_ofs), max(as_ofs)
    weeks, rest = divmod(days, 7)
    dated = collapsed.where(F.col("time") >= F.lit(first - _dt.timedelta(days=days)))
    segments = weekly_segments(dated if horizon else dated.where(F.col("time") <= F.lit(last)), rest, horizon)
    # a week's own window is the first that holds it; the oldest part of a window is a head
    start = F.greatest(F.when(F.col("head"), F.date_add("week", 7 * weeks)).otherwise(F.col("week")), F.lit(first))
    stop = F.least(F.date_add("week", F.when(F.col("head"), 7 * weeks).otherwise(7 * (weeks - 1))), F.lit(last))
    held = segments.withColumn("as_of", F.explode(F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 7 DAYS")))))
    return merged_segments(held, ("as_of", "ticker"))
