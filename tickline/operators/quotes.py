"""Latest trades, poll snapshots and quote messages.

Latest-trade lookups are maxima over ``struct(ts, seq, price)``: a copy of a
trade never changes a maximum, so these operators need no de-duplication
shuffle, and the maxima combine map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.quotes import encode_quote, with_decoded_quote
from tickline.functions.times import (
    at_hour,
    hour_start,
    is_weekday,
    seconds_between,
    stamp_on_date,
    timestamp_literal,
    trade_date,
    wall_micros,
    whole_second,
)
from tickline.operators.bars import distinct_trades
from tickline.operators.selection import restrict_to_symbols

# Weekday poll times of the watchlist quote job, in exchange hours.
POLL_HOURS = (10, 11, 14, 15)
# A quote published more than this long after its trade time is stale.
STALE_AFTER_S = 86400


def latest_trades(trades: DataFrame, n: int = 3) -> DataFrame:
    """The newest ``n`` trades of every ticker by ``(ts, seq)``, each trade once.

    Copies of a trade tie under ``dense_rank``, so at most ``n`` distinct trades
    per ticker survive the map-side group limit before any shuffle; only those
    candidates are de-duplicated and ranked.
    """
    order = [F.col("ts").desc(), F.col("seq").desc(), F.col("trade_id").desc()]
    by_ticker = Window.partitionBy("ticker").orderBy(*order)
    candidates = trades.withColumn("_dr", F.dense_rank().over(by_ticker)).where(F.col("_dr") <= n).drop("_dr")
    unique = distinct_trades(candidates)
    ranked = unique.withColumn("rank", F.row_number().over(by_ticker).cast("int"))
    return ranked.where(F.col("rank") <= n).select("ticker", "rank", "trade_id", "ts", "seq", "price", "volume")


def scheduled_snapshots(trades: DataFrame, hours=POLL_HOURS) -> DataFrame:
    """As-of lookup: each ticker's latest priced trade at each weekday poll time.

    Only trades of the poll's own date with ``ts <= poll time`` count. Each trade goes to the first poll
    at or after it, so there is one maximum per ticker, date and poll, however many polls there are. Polls
    without trades of their own take over the one before.
    """
    hours = sorted(hours)
    priced = trades.where(F.col("price").isNotNull()).withColumn("_d", trade_date("ts")).where(is_weekday("_d"))
    # in microseconds of the day, so a trade is placed by one comparison of whole numbers per poll
    clock = wall_micros("ts") % 86_400_000_000
    first = reduce(lambda later, k: F.when(F.col("_clock") <= hours[k] * 3_600_000_000, k).otherwise(later), reversed(range(len(hours))), F.lit(None).cast("int"))
    own = (
        priced.withColumn("_clock", clock).withColumn("_poll", first).where(F.col("_poll").isNotNull())
        .groupBy("ticker", "_d", "_poll").agg(F.max(F.struct("ts", "seq", "price")).alias("s"))
    )
    later = F.lead("_poll").over(Window.partitionBy("ticker", "_d").orderBy("_poll"))
    last = F.coalesce(later, F.lit(len(hours))) - 1
    polls = F.array(*[at_hour(F.col("_d"), h) for h in hours])
    covered = own.withColumn("_last", last).withColumn("poll_time", F.explode(F.slice(polls, F.col("_poll") + 1, F.col("_last") - F.col("_poll") + 1)))
    return covered.select("ticker", "poll_time", F.col("s.ts").alias("time"), F.col("s.price").alias("price"), F.col("s.seq").alias("seq"))


def latest_trade_at(trades: DataFrame, poll_time) -> DataFrame:
    """Each ticker's latest priced trade with ``ts <= poll_time``: ticker, ts, seq, price."""
    pt = timestamp_literal(poll_time)
    latest = (
        trades.where((F.col("ts") <= pt) & F.col("price").isNotNull())
        .groupBy("ticker")
        .agg(F.max(F.struct("ts", "seq", "price")).alias("s"))
    )
    return latest.select("ticker", "s.ts", "s.seq", "s.price")


def encode_quotes(quotes: DataFrame) -> DataFrame:
    """Adds ``value``: the UTF-8 JSON message of each ``ticker, time, price`` row."""
    return quotes.withColumn("value", encode_quote("ticker", "time", "price"))


def watchlist_quotes(trades: DataFrame, watchlist: DataFrame, poll_time) -> DataFrame:
    """One poll: each watched ticker's latest trade at ``poll_time`` as a quote message.

    Columns ticker, time (cut to the whole second), price, value.
    """
    latest = latest_trade_at(restrict_to_symbols(trades, watchlist), poll_time)
    quotes = latest.select("ticker", whole_second("ts").alias("time"), "price")
    return encode_quotes(quotes)


def decode_quotes(messages: DataFrame) -> DataFrame:
    """Every message as ``msg_id, ticker, time, price, reason``; reason NULL means valid."""
    return with_decoded_quote(messages.select("msg_id", "value")).select(
        "msg_id", "q.ticker", "q.time", "q.price", "q.reason"
    )


def valid_quotes(messages: DataFrame, keep=("msg_id",)) -> DataFrame:
    """Valid decoded quotes with the listed message columns kept."""
    decoded = with_decoded_quote(messages.select(*keep, "value"))
    return decoded.where(F.col("q.reason").isNull()).select(*keep, "q.ticker", "q.time", "q.price")


def quote_time_anomalies(messages: DataFrame, stale_after_s: float = STALE_AFTER_S) -> DataFrame:
    """Valid quotes whose trade time is after the publish time ('future') or more than
    ``stale_after_s`` before it ('stale')."""
    q = valid_quotes(messages, keep=("msg_id", "publish_time"))
    kind = F.when(F.col("time") > F.col("publish_time"), F.lit("future")).when(
        seconds_between("publish_time", "time") > F.lit(float(stale_after_s)), F.lit("stale")
    )
    return q.select("msg_id", "ticker", "time", "publish_time", kind.alias("kind")).where(F.col("kind").isNotNull())


def stamp_trade_time(polls: DataFrame) -> DataFrame:
    """Undated poll trades stamped with the poll's date: poll_id, ticker, price, trade_time, stale.

    ``stale`` is true when the stamp lands after the poll, which means the trade
    belongs to an earlier session.
    """
    stamp = stamp_on_date(trade_date("polled_at"), F.col("time"))
    return polls.select(
        "poll_id",
        "ticker",
        "price",
        stamp.alias("trade_time"),
        "polled_at",
    ).withColumn("stale", F.col("trade_time") > F.col("polled_at"))


def split_poll_messages(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Poll rows split into (publishable quote messages, set-aside rows with a reason).

    A row is published when its stamp is readable, not after the poll, and it has
    a price. Reasons: unstampable, stale, no_price.
    """
    stamped = stamp_trade_time(polls)
    reason = (
        F.when(F.col("trade_time").isNull(), F.lit("unstampable"))
        .when(F.col("stale"), F.lit("stale"))
        .when(F.col("price").isNull(), F.lit("no_price"))
    )
    marked = stamped.withColumn("reason", reason)
    good = encode_quotes(
        marked.where(F.col("reason").isNull()).select("poll_id", "ticker", F.col("trade_time").alias("time"), "price")
    )
    bad = marked.where(F.col("reason").isNotNull()).select("poll_id", "reason")
    return good, bad


def hourly_chart_series(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Last quote of each watched ticker in each clock hour; a higher price wins a tie in time."""
    watched = restrict_to_symbols(quotes, watchlist)
    return (
        watched.groupBy("ticker", hour_start("time").alias("hour"))
        .agg(F.max(F.struct("time", "price")).alias("s"))
        .select("ticker", "hour", "s.time", "s.price")
    )


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """One row per distinct (ticker, time, price) with the smallest msg_id carrying it."""
    return quotes.groupBy("ticker", "time", "price").agg(F.min("msg_id").alias("msg_id"))


def scheduled_quotes(trades: DataFrame, watchlist: DataFrame, hours=POLL_HOURS) -> DataFrame:
    """The messages that polls of watched tickers should have sent: ticker, time, poll_time, price.

    Polls that find the same trade, or another one of the same second, count once, as the earliest.
    """
    finite = F.col("price").isNotNull() & ~F.isnan("price") & (F.abs("price") < F.lit(float("inf")))
    polled = scheduled_snapshots(restrict_to_symbols(trades.where(finite), watchlist), hours)
    seen = polled.groupBy("ticker", whole_second("time").alias("time")).agg(F.min(F.struct("poll_time", "price")).alias("s"))
    return seen.select("ticker", "time", "s.poll_time", "s.price")


def unpublished(quotes: DataFrame, messages: DataFrame) -> DataFrame:
    """Quotes whose ticker and time no valid message has, whatever its price."""
    sent = with_decoded_quote(messages.select("value")).where(F.col("q.reason").isNull()).select("q.ticker", "q.time")
    return quotes.join(sent, ["ticker", "time"], "left_anti").select(*quotes.columns)
