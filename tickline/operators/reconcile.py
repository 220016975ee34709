"""Reconciliation of bars from different origins, per ticker and bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.operators.bars import daily_bars, hourly_bars
from tickline.operators.screen import collapse_bars
from tickline.functions.times import trade_date


def _status(left_present, right_present, left_name, right_name):
    return (
        F.when(left_present & right_present, F.lit("both"))
        .when(left_present, F.lit(f"{left_name}_only"))
        .otherwise(F.lit(f"{right_name}_only"))
    )


def vendor_trade_bar_diff(vendor_bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Vendor daily bars against daily bars built from ticks, per ticker and date.

    status is 'conflict' when the vendor has two different rows for the key
    (vendor values are then NULL), else both, vendor_only or trades_only.
    """
    vendor = collapse_bars(vendor_bars.where(F.col("time").isNotNull())).select(
        "ticker", "time", F.col("close").alias("vendor_close"), F.col("volume").alias("vendor_volume"),
        "conflict", F.lit(True).alias("_v"),
    )
    built = daily_bars(trades).select(
        "ticker", "time", F.col("close").alias("trade_close"), F.col("volume").alias("trade_volume"),
        F.lit(True).alias("_t"),
    )
    j = vendor.join(built, ["ticker", "time"], "full_outer")
    conflict = F.coalesce(F.col("conflict"), F.lit(False))
    status = F.when(conflict, F.lit("conflict")).otherwise(
        _status(F.col("_v").isNotNull(), F.col("_t").isNotNull(), "vendor", "trades")
    )
    return j.select(
        "ticker",
        "time",
        F.when(~conflict, F.col("vendor_close")).alias("vendor_close"),
        F.when(~conflict, F.col("vendor_volume")).alias("vendor_volume"),
        "trade_close",
        "trade_volume",
        status.alias("status"),
    )


def landed_vs_trade_hourly_diff(landed: DataFrame, trades: DataFrame, landed_dates: DataFrame) -> DataFrame:
    """Landed hourly bars against hourly bars rebuilt from ticks of the landed dates.

    ``landed`` holds accepted lines with line_id; for a (ticker, time) landed
    more than once the line with the largest line_id wins.
    """
    latest = landed.groupBy("ticker", "time").agg(
        F.max_by("close", "line_id").alias("landed_close"),
        F.max_by("volume", "line_id").alias("landed_volume"),
    ).withColumn("_l", F.lit(True))
    dates = landed_dates.select(F.col("date").alias("_date")).distinct()
    on_dates = trades.join(dates, trade_date("ts") == F.col("_date"), "left_semi")
    rebuilt = hourly_bars(on_dates).select(
        "ticker", "time", F.col("close").alias("trade_close"), F.col("volume").alias("trade_volume"),
        F.lit(True).alias("_t"),
    )
    j = latest.join(rebuilt, ["ticker", "time"], "full_outer")
    status = _status(F.col("_l").isNotNull(), F.col("_t").isNotNull(), "landed", "trades")
    return j.select("ticker", "time", "landed_close", "landed_volume", "trade_close", "trade_volume", status.alias("status"))

