"""Bars rebuilt from trades where what was stored is missing, unusable or incomplete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.times import at_hour, hour_start, is_weekday, trade_date
from tickline.operators.bars import BAR_TRADE_COLUMNS, distinct_trades
from tickline.operators.screen import collapse_bars
from tickline.schemas import BAR_COLUMNS, PRICE_COLUMNS

#: Hour at which a session's bars are first landed.
LANDING_HOUR = 16


def is_sound_price(price) -> Column:
    """True for a finite price above 0, and never NULL. NaN is greater than infinity here."""
    return F.coalesce((F.col(price) > 0) & (F.col(price) < F.lit(float("inf"))), F.lit(False))


def sound_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and date whose rows all agree and have a finite close above 0 and a volume."""
    one = collapse_bars(bars).where(~F.col("conflict") & is_sound_price("close") & F.col("volume").isNotNull())
    return one.select(*BAR_COLUMNS)


def _ohlcv(price: Column) -> list[Column]:
    """Bar columns of trades that the caller counts once each; those of one time and sequence number are ordered by their id."""
    order = F.when(price.isNotNull(), F.struct("ts", "seq", "trade_id"))
    values = F.min_by("price", order), F.max(price), F.min(price), F.max_by("price", order), F.sum("volume")
    return [v.alias(c) for v, c in zip(values, PRICE_COLUMNS)]


def bars_for_gaps(trades: DataFrame, gaps: DataFrame) -> DataFrame:
    """Daily bars for the given tickers and dates (``ticker``, ``time``) from trades with a finite price above 0.

    Trades without such a price only add to the volume. A ticker and date without any gives no bar.
    """
    wanted = trades.withColumn("time", trade_date("ts")).join(gaps, ["ticker", "time"], "left_semi")
    price = F.when(is_sound_price("price"), F.col("price"))
    once = distinct_trades(wanted.select("trade_id", "ticker", "time", "ts", "seq", "price", "volume"))
    return once.groupBy("ticker", "time").agg(*_ohlcv(price)).where(F.col("close").isNotNull()).select(*BAR_COLUMNS)


def bars_with_late_trades(trades: DataFrame) -> DataFrame:
    """Hourly bars of weekday sessions with their ``session_date`` and ``late_trades``, the number received after the day's landing.

    A trade delivered twice counts once, and is late if every delivery was. Trades are shuffled once, by ticker and hour, and sorted
    once; copies are dropped and bars built in that order.
    """
    late = F.col("received_at") > at_hour(trade_date("ts"), LANDING_HOUR)
    sessions = trades.where(is_weekday(trade_date("ts"))).select(*BAR_TRADE_COLUMNS, late.alias("late"))
    hours = sessions.repartition("ticker", hour_start("ts")).withColumn("time", hour_start("ts"))
    copy = F.first(F.struct("ts", "seq", "price", "volume"))
    once = hours.groupBy("ticker", "time", "trade_id").agg(F.every("late").alias("late"), copy.alias("copy")).select("ticker", "time", "trade_id", "late", "copy.*")
    bars = once.groupBy("ticker", "time").agg(*_ohlcv(F.col("price")), F.count_if("late").alias("late_trades"))
    return bars.select(*BAR_COLUMNS, trade_date("time").alias("session_date"), "late_trades")
