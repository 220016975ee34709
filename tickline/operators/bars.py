"""OHLCV bars from a tick feed.

A trade delivered twice (same ``trade_id``) counts once. The de-duplication
shuffles on ``(trade_id, ticker)``, which spreads even a ticker holding a third
of all trades evenly over the cluster; the bar aggregation after it combines
partial bars per task, so only one partial bar per ticker, bucket and task
crosses the second shuffle.

Open and close are the prices of the first and last trade by ``(ts, seq)``
among trades with a price; high and low are the extreme prices; volume sums the
non-NULL volumes. A bucket whose prices are all NULL keeps its volume and gets
NULL prices. Empty buckets give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.times import hour_start, trade_date
from tickline.schemas import BAR_COLUMNS, PRICE_COLUMNS


#: What bars need of a trade.
BAR_TRADE_COLUMNS = ["trade_id", "ticker", "ts", "seq", "price", "volume"]


def dedupe_trades(trades: DataFrame) -> DataFrame:
    """One row per trade: the delivery with the earliest ``received_at``.

    Copies of a trade carry the same values apart from when they reached us, so
    grouping on every other column and keeping the earliest ``received_at`` keeps
    exactly one row per trade. Grouping keys may be strings while the only
    buffer is a timestamp, so this runs as a hash aggregate with map-side combine.
    """
    keys = [c for c in trades.columns if c != "received_at"]
    return trades.groupBy(*keys).agg(F.min("received_at").alias("received_at")).select(*trades.columns)


def trades_by_day(trades: DataFrame) -> DataFrame:
    """The columns that bars need, with each trade's ``day`` and ``hour``; all trades of a ticker and day are in one task.

    Distinct trades, hourly bars and daily bars made from them need no further shuffle. A ticker with many trades is spread over its days.
    """
    days = trades.select(*BAR_TRADE_COLUMNS, trade_date("ts").alias("day"))
    return days.repartition("ticker", "day").withColumn("hour", hour_start("ts"))


def trades_by_hour(trades: DataFrame) -> DataFrame:
    """As ``trades_by_day``, but only the trades of a ticker and hour are sure to be in one task.

    Daily bars then take a second, small shuffle. That suits a feed of few days, in which one day of a ticker may be much.
    """
    dealt = trades.select(*BAR_TRADE_COLUMNS).repartition("ticker", hour_start("ts"))
    return dealt.withColumns({"day": trade_date("ts"), "hour": hour_start("ts")})


def distinct_trades(trades: DataFrame, *shared: str) -> DataFrame:
    """Trades with each ``trade_id`` once, for aggregates where copies must not count twice.

    Copies of a trade are identical rows, so grouping on ``(trade_id, ticker)``
    and keeping any copy's values is exact. Columns a caller never reads are
    pruned out of the shuffle; for the numeric and time columns that bars read,
    every buffer is fixed-width, so this is a hash aggregate that combines
    copies map-side.

    ``shared`` names columns by which trades were gathered and that all copies have in common. Grouping on these too leaves trades
    where they are. They are then sorted once, by ticker, these columns and ``trade_id``; aggregates over them use that order.
    """
    if shared:
        keys = ["ticker", *shared, "trade_id"]
        copy = F.first(F.struct(*[c for c in trades.columns if c not in keys]))
        return trades.groupBy(*keys).agg(copy.alias("copy")).select(*keys, "copy.*")
    others = [c for c in trades.columns if c not in ("trade_id", "ticker")]
    return trades.groupBy("trade_id", "ticker").agg(*[F.first(c).alias(c) for c in others])


def _order_key() -> Column:
    """Order of trades within a bar: by time, then exchange sequence; priced trades only."""
    return F.when(F.col("price").isNotNull(), F.struct("ts", "seq"))


def ohlcv_aggregates() -> list[Column]:
    key = _order_key()
    return [
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def bars_by(trades: DataFrame, time_col: Column, *within: str) -> DataFrame:
    """Bars of already de-duplicated trades grouped by ticker and ``time_col``; columns ``within`` which a bar lies are kept."""
    return (
        trades.select("ticker", *within, "ts", "seq", "price", "volume", time_col.alias("time"))
        .groupBy("ticker", *within, "time")
        .agg(*ohlcv_aggregates())
        .select(*BAR_COLUMNS, *within)
    )


def hourly_bars(trades: DataFrame, dedupe: bool = True, by_day: bool = False) -> DataFrame:
    """Bars per ticker and clock hour ``[h, h+1)``, labelled by the hour's start.

    ``by_day`` is for trades that come from ``trades_by_day``; the bars then keep their ``day``.
    """
    src = distinct_trades(trades) if dedupe else trades
    return bars_by(src, F.col("hour"), "day") if by_day else bars_by(src, hour_start("ts"))


def daily_bars(trades: DataFrame, dedupe: bool = True, by_day: bool = False) -> DataFrame:
    """Bars per ticker and exchange-local date. ``by_day`` is for trades that come from ``trades_by_day``."""
    src = distinct_trades(trades) if dedupe else trades
    return bars_by(src, F.col("day") if by_day else trade_date("ts"))


def rollup_to_daily(hourly: DataFrame) -> DataFrame:
    """Roll hourly bars up to daily ones, by their ``day`` if they have it.

    Open is the open of the earliest hour that has one, close the close of the
    latest such hour; high, low and volume combine as max, min and sum. The hours
    are compared as structs, as trades are, so that bars which are sorted already
    are rolled up in that order and no table of days is held in memory.
    """
    filled = lambda c: F.when(F.col(c).isNotNull(), F.struct("time"))
    dated = hourly if "day" in hourly.columns else hourly.withColumn("day", trade_date("time"))
    return (
        dated.groupBy("ticker", "day")
        .agg(
            F.min_by("open", filled("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", filled("close")).alias("close"),
            F.sum("volume").alias("volume"),
        )
        .withColumnRenamed("day", "time")
        .select(*BAR_COLUMNS)
    )


def daily_from_landed_hours(hourly: DataFrame) -> DataFrame:
    """Daily bars from landed hourly ones, of which the largest ``line_id`` counts for each ticker and hour.

    Open and close are the earliest and latest that are filled in; any value is NULL if no hour has it.
    """
    last = hourly.groupBy("ticker", "time").agg(F.max_by(F.struct(*PRICE_COLUMNS), "line_id").alias("b")).select("ticker", "time", "b.*")
    filled = lambda c: F.when(F.col(c).isNotNull(), F.col("time"))
    return last.groupBy("ticker", trade_date("time").alias("day")).agg(
        F.min_by("open", filled("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", filled("close")).alias("close"), F.sum("volume").alias("volume"),
    ).withColumnRenamed("day", "time").select(*BAR_COLUMNS)
