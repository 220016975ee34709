"""The scheduled jobs: weekly screen, history snapshot, session landing and backfill,
watchlist poll and the chart datasets.

Each job is one Spark application step: filter and semi-join first (pushed to
the parquet scan), aggregate once, write once. Side outputs (missing symbols,
coverage counts) are small tables written beside the main landing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.times import timestamp_literal, trade_date
from tickline.operators import bars as bar_ops
from tickline.operators import quotes as quote_ops
from tickline.operators import screen as screen_ops
from tickline.operators.bars import distinct_trades
from tickline.operators.selection import ingest_coverage, missing_symbols, months_back, restrict_to_symbols, single_session, trailing_range
from tickline.plans.bars import _DEDUPED_TRADES, _OHLCV
from tickline.plans.io import READ_DAILY_BAR_CSV_SQL, SESSION_LANDING_SCHEMA
from tickline.plans.screens import _features_sql
from tickline.schemas import BAR_COLUMNS, DAILY_BAR_SCHEMA, SCREEN_COLUMNS
from tickline.sources import sinks
from tickline.sources.symbols import symbol_list
from tickline.sources.tables import fresh_location, job_location, read_table


def _date(value) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def _ts(value) -> _dt.datetime:
    return _dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def _trade_range(trades: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Trades with date(ts) in [start, end], written as a ts range so the scan can prune."""
    lo = timestamp_literal(start)
    hi = timestamp_literal(end + _dt.timedelta(days=1))
    return trades.where((F.col("ts") >= lo) & (F.col("ts") < hi))


def _universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return symbol_list(read_table(spark, tables_dir, "symbol_files"), "universe")


def _watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return symbol_list(read_table(spark, tables_dir, "symbol_files"), "watchlist")


def weekly_screen(bars: DataFrame, universe: DataFrame, as_of, days: int, snapshot: str, table: str, location: str) -> None:
    """Cut vendor bars to the universe and ``days`` days, land them in the table ``snapshot``, dealt out by ticker,
    screen them without a further shuffle, and replace the result table."""
    cut = trailing_range(restrict_to_symbols(bars, universe), as_of, days)
    sinks.land_bucketed_snapshot(cut, snapshot, f"{location}/snapshot")
    passing = screen_ops.steady_growth_screen(bars.sparkSession.table(snapshot))
    sinks.overwrite_table(passing, table, "parquet", path=f"{location}/result")


def weekly_growth_screen_job(spark: SparkSession, tables_dir: str, as_of="2024-03-01", days=360, table="weekly_growth_screen", location=None) -> DataFrame:
    """Weekly: universe tickers' last ``days`` days of vendor bars, landed and screened.

    Each run replaces the result ``table`` and the snapshot, ``<table>_history``, which lie at one fixed location.
    """
    location = location or job_location(spark, "weekly-screen", tables_dir)
    bars, universe = read_table(spark, tables_dir, "daily_bars"), _universe(spark, tables_dir)
    weekly_screen(bars, universe, _date(as_of), days, f"{table}_history", table, location)
    return spark.table(table).select(*SCREEN_COLUMNS)


def build_history(trades: DataFrame, universe: DataFrame, as_of, days: int) -> DataFrame:
    """Daily bars of universe tickers over ``[as_of - days, as_of]`` from the tick feed."""
    as_of = _date(as_of)
    cut = _trade_range(trades, as_of - _dt.timedelta(days=days), as_of)
    return bar_ops.daily_bars(restrict_to_symbols(cut, universe))


def history_snapshot_job(spark: SparkSession, tables_dir: str, as_of="2024-03-01", days=360, location=None) -> DataFrame:
    """The 360-day daily history of universe tickers built from ticks, landed as the snapshot.

    The universe symbols that yielded no bar are written beside it.
    """
    universe = _universe(spark, tables_dir)
    history = build_history(read_table(spark, tables_dir, "trades"), universe, as_of, days)
    location = location or job_location(spark, "history", tables_dir)
    sinks.land_snapshot(history, f"{location}/snapshot")
    landed = sinks.read_landing(spark, f"{location}/snapshot", DAILY_BAR_SCHEMA)
    missing_symbols(universe, landed).write.mode("overwrite").parquet(f"{location}/missing_symbols")
    return landed.select(*BAR_COLUMNS)


def session_bars(trades: DataFrame, universe: DataFrame, start, end=None, weekdays_only: bool = False) -> DataFrame:
    """Hourly bars of universe tickers for the sessions ``start..end`` with ``session_date``."""
    start = _date(start)
    end = _date(end) if end is not None else start
    cut = _trade_range(trades, start, end).withColumn("_d", trade_date("ts"))
    cut = cut.where(F.dayofweek("_d").between(2, 6)) if weekdays_only else cut
    hourly = bar_ops.hourly_bars(restrict_to_symbols(cut.drop("_d"), universe))
    return hourly.withColumn("session_date", F.to_date("time"))


def session_bars_landing_job(spark: SparkSession, tables_dir: str, session_date="2024-01-15", location=None) -> DataFrame:
    """Daily: one session's hourly bars of universe tickers, landed under that date only.

    Side outputs beside the landing: universe symbols without trades that day and
    the counts of symbols requested, loaded and missing and rows loaded.
    """
    universe = _universe(spark, tables_dir)
    bars = session_bars(read_table(spark, tables_dir, "trades"), universe, session_date)
    location = location or job_location(spark, "sessions", tables_dir)
    sinks.land_session(bars, f"{location}/bars", dates=[_date(session_date)])
    landed = sinks.read_landing(spark, f"{location}/bars", SESSION_LANDING_SCHEMA).where(
        F.col("session_date") == F.lit(_date(session_date))
    )
    missing_symbols(universe, landed).write.mode("overwrite").parquet(f"{location}/missing_symbols")
    ingest_coverage(universe, landed).write.mode("overwrite").parquet(f"{location}/coverage")
    return landed


def session_backfill_job(spark: SparkSession, tables_dir: str, from_date="2024-01-08", to_date="2024-01-19", location=None) -> DataFrame:
    """Land the hourly session bars of every weekday in a range.

    All dates are built in one job and written with dynamic partition overwrite:
    each date's partition is replaced as a whole, so a rerun or a resumed run of
    any sub-range leaves no date twice and none missing.
    """
    universe = _universe(spark, tables_dir)
    bars = session_bars(read_table(spark, tables_dir, "trades"), universe, from_date, to_date, weekdays_only=True)
    location = location or job_location(spark, "backfill", tables_dir)
    span = (_date(to_date) - _date(from_date)).days + 1
    sinks.land_session(bars, location, dates=[_date(from_date) + _dt.timedelta(days=i) for i in range(span)])
    return sinks.read_landing(spark, location, SESSION_LANDING_SCHEMA)


def session_flow_report_job(spark: SparkSession, tables_dir: str, session_date="2024-03-01") -> DataFrame:
    """What each universe ticker traded in one session: turnover, average price, buying against selling."""
    day = single_session(read_table(spark, tables_dir, "trades"), session_date, "ts")
    trades = distinct_trades(restrict_to_symbols(day, _universe(spark, tables_dir)))
    both = F.when(F.col("price").isNotNull(), F.col("volume"))
    side = lambda name: F.coalesce(F.sum(F.when(F.col("side") == name, F.col("volume"))), F.lit(0.0))
    return trades.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("volume"), F.sum(F.col("price") * F.col("volume")).alias("turnover"),
        F.try_divide(F.sum(F.col("price") * F.col("volume")), F.sum(both)).alias("vwap"), side("B").alias("buy_volume"), side("S").alias("sell_volume"),
    )


def history_refetch_list_job(spark: SparkSession, tables_dir: str, as_of="2024-03-01", days=360) -> DataFrame:
    """Every universe ticker and session date without one sound bar in the trailing history, and why.

    A ticker is expected on all session dates from its own first one on, or on all if it has none. The
    session dates are as few as the calendar has, so they are copied to every task.
    """
    universe = _universe(spark, tables_dir).select("ticker").distinct()
    window = trailing_range(restrict_to_symbols(read_table(spark, tables_dir, "daily_bars"), universe), as_of, days)
    bars = screen_ops.collapse_bars(window)
    sound = F.coalesce((F.col("close") > 0) & ~F.isnan("close") & F.col("volume").isNotNull(), F.lit(False))
    state = bars.select("ticker", "time", F.when(F.col("conflict"), "conflict").when(~sound, "bad").otherwise("sound").alias("reason"))
    dates = window.agg(F.sort_array(F.collect_set("time")).alias("dates"))
    first = window.groupBy("ticker").agg(F.min("time").alias("first"))
    expected = (
        universe.join(first, "ticker", "left").join(F.broadcast(dates))
        .select("ticker", "first", F.explode("dates").alias("time"))
        .where(F.col("first").isNull() | (F.col("time") >= F.col("first")))
    )
    found = expected.join(state, ["ticker", "time"], "left").select("ticker", "time", F.coalesce("reason", F.lit("missing")).alias("reason"))
    return found.where("reason != 'sound'")


def watchlist_quote_poll_job(spark: SparkSession, tables_dir: str, poll_time="2024-01-15 10:00:00", format="parquet", **topic) -> DataFrame:
    """One poll: each watched ticker's latest trade at ``poll_time``, encoded and published.

    ``format`` and the options in ``topic`` name where to publish, such as ``format="kafka", topic="quotes"``; without options it is this job's
    own folder. Quotes that the topic has already aren't sent again, so a retried poll repeats nothing.
    """
    quotes = quote_ops.watchlist_quotes(read_table(spark, tables_dir, "trades"), _watchlist(spark, tables_dir), _ts(poll_time))
    polled = fresh_location(spark, "poll")
    quotes.write.parquet(polled)
    topic = topic or {"path": f"{job_location(spark, 'quote-polls', tables_dir)}/topic"}
    publish_new_quotes(spark.read.parquet(polled), format, topic)
    return spark.read.parquet(polled).select("ticker", "time", "price", "value")


def publish_new_quotes(quotes: DataFrame, format: str, topic: dict) -> None:
    """Publish the quotes whose ticker and time no message in the topic has."""
    spark = quotes.sparkSession
    missing = fresh_location(spark, "unpublished-quotes")
    quote_ops.unpublished(quotes, sinks.read_topic(spark, format, **topic)).write.parquet(missing)
    sinks.publish_quotes(spark.read.parquet(missing), format, **topic)


def quarter_chart_dataset_job(spark: SparkSession, tables_dir: str, as_of="2024-03-01", days=360, months=3) -> DataFrame:
    """Closes of tickers that passed the weekly screen, cut to the last ``months`` months
    after screening (cutting first would change who passes)."""
    as_of_d = _date(as_of)
    bars = read_table(spark, tables_dir, "daily_bars")
    window = trailing_range(restrict_to_symbols(bars, _universe(spark, tables_dir)), as_of_d, days)
    passed = screen_ops.steady_growth_screen(window)
    start = months_back(as_of_d, months)
    return passed.where(F.col("time").between(F.lit(start), F.lit(as_of_d))).select("time", "ticker", "close")


# DuckDB restatements over views named like the tables; used to check the plans.


def _symbols_sql(list_name: str) -> str:
    return f"""SELECT DISTINCT tok AS ticker FROM (
  SELECT unnest(string_split_regex(line, '[ \\t\\r\\n\\f\\v]+')) AS tok FROM symbol_files WHERE list_name = '{list_name}'
) WHERE tok <> ''"""


def _screen_over(source: str) -> str:
    return f"""WITH {_features_sql(source)}
SELECT time, ticker, close, min_volume FROM feat
WHERE max_diff_close < 10 AND trending > 0 AND NOT isnan(trending) AND min_volume > 2000"""


_UNIVERSE_WINDOW = f"""SELECT time, open, high, low, close, volume, ticker FROM daily_bars
WHERE ticker IN ({_symbols_sql('universe')}) AND time BETWEEN DATE '2024-03-01' - INTERVAL 360 DAY AND DATE '2024-03-01'"""

WEEKLY_GROWTH_SCREEN_JOB_SQL = _screen_over(_UNIVERSE_WINDOW)

SCREEN_FROM_LANDED_CSV_SQL = _screen_over(
    f"SELECT time, open, high, low, close, volume, ticker FROM ({READ_DAILY_BAR_CSV_SQL})"
)

QUARTER_CHART_DATASET_JOB_SQL = f"""
SELECT time, ticker, close FROM ({_screen_over(_UNIVERSE_WINDOW)})
WHERE time BETWEEN DATE '2023-12-01' AND DATE '2024-03-01'
"""

HISTORY_SNAPSHOT_JOB_SQL = f"""
WITH t AS ({_DEDUPED_TRADES})
SELECT CAST(ts AS DATE) AS time, {_OHLCV}, ticker FROM t
WHERE ticker IN ({_symbols_sql('universe')})
  AND CAST(ts AS DATE) BETWEEN DATE '2024-03-01' - INTERVAL 360 DAY AND DATE '2024-03-01'
GROUP BY ticker, CAST(ts AS DATE)
"""

SCREEN_FROM_TRADES_SQL = _screen_over(HISTORY_SNAPSHOT_JOB_SQL)


def _session_sql(where: str) -> str:
    return f"""
WITH t AS ({_DEDUPED_TRADES})
SELECT date_trunc('hour', ts) AS time, {_OHLCV}, ticker, CAST(ts AS DATE) AS session_date FROM t
WHERE {where}
GROUP BY ticker, date_trunc('hour', ts), CAST(ts AS DATE)
"""


SESSION_BARS_LANDING_JOB_SQL = _session_sql(
    f"ticker IN ({_symbols_sql('universe')}) AND CAST(ts AS DATE) = DATE '2024-01-15'"
)

SESSION_BACKFILL_JOB_SQL = _session_sql(
    f"ticker IN ({_symbols_sql('universe')}) AND CAST(ts AS DATE) BETWEEN DATE '2024-01-08' AND DATE '2024-01-19'"
    " AND isodow(ts) <= 5"
)

WATCHLIST_QUOTE_POLL_JOB_SQL = f"""
WITH t AS (SELECT * FROM ({_DEDUPED_TRADES}) WHERE price IS NOT NULL AND ts <= TIMESTAMP '2024-01-15 10:00:00'
           AND ticker IN ({_symbols_sql('watchlist')})),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, seq DESC, price DESC) AS rn FROM t)
SELECT ticker, date_trunc('second', ts) AS time, price FROM r WHERE rn = 1
"""


SESSION_FLOW_REPORT_SQL = """
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades WHERE ts::DATE = DATE '2024-03-01'
           AND ticker IN (SELECT unnest(regexp_split_to_array(line, '\\s+')) FROM symbol_files WHERE list_name = 'universe'))
SELECT ticker, count(*) AS trades, sum(volume) AS volume, sum(price * volume) AS turnover,
       sum(price * volume) / nullif(sum(volume) FILTER (WHERE price IS NOT NULL), 0) AS vwap,
       coalesce(sum(volume) FILTER (WHERE side = 'B'), 0) AS buy_volume, coalesce(sum(volume) FILTER (WHERE side = 'S'), 0) AS sell_volume
FROM t GROUP BY ticker
"""

HISTORY_REFETCH_LIST_SQL = """
WITH u AS (SELECT DISTINCT s AS ticker FROM (SELECT unnest(regexp_split_to_array(line, '\\s+')) AS s FROM symbol_files WHERE list_name = 'universe') WHERE s != ''),
w AS (SELECT DISTINCT * FROM daily_bars WHERE ticker IN (FROM u) AND time BETWEEN DATE '2024-03-01' - 360 AND DATE '2024-03-01'),
e AS (SELECT u.ticker, d.time FROM u CROSS JOIN (SELECT DISTINCT time FROM w) d
      LEFT JOIN (SELECT ticker, min(time) AS first FROM w GROUP BY ticker) f ON f.ticker = u.ticker WHERE first IS NULL OR d.time >= first),
r AS (SELECT e.ticker, e.time, count(w.ticker) AS n, bool_and(coalesce(close > 0 AND NOT isnan(close) AND volume IS NOT NULL, false)) AS sound
      FROM e LEFT JOIN w ON w.ticker = e.ticker AND w.time = e.time GROUP BY ALL)
SELECT ticker, time, CASE WHEN n = 0 THEN 'missing' WHEN n > 1 THEN 'conflict' ELSE 'bad' END AS reason FROM r WHERE n != 1 OR NOT sound
"""
