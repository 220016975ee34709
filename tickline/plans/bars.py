"""Bar-building, feed and reconciliation jobs over the tick feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import bars as bar_ops
from tickline.operators import quality, quotes, reconcile
from tickline.operators.selection import restrict_to_symbols
from tickline.sources.bar_csv import accepted_hourly_lines
from tickline.sources.symbols import symbol_list
from tickline.schemas import TRADE_COLUMNS, TRADE_SCHEMA
from tickline.sources.tables import fresh_location, read_table


def hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OHLCV bars per ticker and clock hour from the whole tick feed."""
    return bar_ops.hourly_bars(read_table(spark, tables_dir, "trades"))


def daily_bars_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OHLCV bars per ticker and exchange-local date from the whole tick feed."""
    return bar_ops.daily_bars(read_table(spark, tables_dir, "trades"))


def daily_rollup_from_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars rolled up to days, with ``matches`` against bars built directly.

    Trades are shuffled once, by ticker and day. Both sides remove copies and build
    their bars from that shuffle, so only finished daily bars are shuffled again.
    """
    trades = bar_ops.distinct_trades(bar_ops.trades_by_day(read_table(spark, tables_dir, "trades")), "day", "hour")
    rolled = bar_ops.rollup_to_daily(bar_ops.hourly_bars(trades, dedupe=False, by_day=True))
    direct = bar_ops.daily_bars(trades, dedupe=False, by_day=True)
    cols = ["open", "high", "low", "close", "volume"]
    d = direct.select(F.col("ticker").alias("_d_ticker"), F.col("time").alias("_d_time"), *[F.col(c).alias(f"_d_{c}") for c in cols])
    # A null-safe key keeps the optimizer from adding a not-null filter to one side
    # only, so both sides stay identical down to the shuffle of trades and share it.
    key = F.col("ticker").eqNullSafe(F.col("_d_ticker")) & F.col("time").eqNullSafe(F.col("_d_time"))
    j = rolled.join(d, key, "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_d_{c}"))
    return j.select("time", *cols, "ticker", same.alias("matches"))


def restrict_to_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades whose ticker is in the universe list, with their multiplicity."""
    trades = read_table(spark, tables_dir, "trades")
    universe = symbol_list(read_table(spark, tables_dir, "symbol_files"), "universe")
    return restrict_to_symbols(trades, universe)


def dedupe_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tick feed with each trade once, keeping its earliest delivery, written as a table
    and read back. Each task writes one file; partitioning by date here would make every
    task write a file per date."""
    location = fresh_location(spark, "deduped-trades")
    bar_ops.dedupe_trades(read_table(spark, tables_dir, "trades")).write.mode("overwrite").parquet(location)
    return spark.read.schema(TRADE_SCHEMA).parquet(location).select(*TRADE_COLUMNS)


def latest_trades(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The newest ``n`` trades of every ticker."""
    return quotes.latest_trades(read_table(spark, tables_dir, "trades"), n)


def scheduled_poll_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's latest trade at each weekday poll time, same session only."""
    return quotes.scheduled_snapshots(read_table(spark, tables_dir, "trades"))


def vendor_trade_bar_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor daily bars reconciled with daily bars built from the tick feed."""
    return reconcile.vendor_trade_bar_diff(
        read_table(spark, tables_dir, "daily_bars"), read_table(spark, tables_dir, "trades")
    )


def landed_vs_trade_hourly_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed hourly bar files reconciled with hourly bars rebuilt from the tick feed."""
    lines = read_table(spark, tables_dir, "bar_files")
    landed, _ = accepted_hourly_lines(lines, "daily/")
    dates = lines.select(
        F.regexp_extract("file_name", r"^daily/daily_(\d{4}-\d{2}-\d{2})/", 1).alias("d")
    ).where(F.col("d") != "").select(F.col("d").try_cast("date").alias("date")).where(F.col("date").isNotNull())
    return reconcile.landed_vs_trade_hourly_diff(landed, read_table(spark, tables_dir, "trades"), dates)


def session_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which the feed has trades, with trade, ticker and volume counts."""
    return quality.session_calendar(read_table(spark, tables_dir, "trades"))


def ticker_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last trading date, trading days and trades per ticker."""
    return quality.ticker_activity_span(read_table(spark, tables_dir, "trades"))


# DuckDB restatements over views named like the tables; used to check the plans.
_DEDUPED_TRADES = "SELECT DISTINCT ON (trade_id) * FROM trades ORDER BY trade_id, received_at"

_OHLCV = """first(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS close,
       sum(volume) AS volume"""

HOURLY_BARS_SQL = f"""
WITH t AS ({_DEDUPED_TRADES})
SELECT date_trunc('hour', ts) AS time, {_OHLCV}, ticker
FROM t GROUP BY ticker, date_trunc('hour', ts)
"""

DAILY_BARS_FROM_TRADES_SQL = f"""
WITH t AS ({_DEDUPED_TRADES})
SELECT CAST(ts AS DATE) AS time, {_OHLCV}, ticker
FROM t GROUP BY ticker, CAST(ts AS DATE)
"""

RESTRICT_TO_UNIVERSE_SQL = """
WITH u AS (
  SELECT DISTINCT unnest(string_split_regex(line, '[ \\t\\r\\n\\f\\v]+')) AS ticker
  FROM symbol_files WHERE list_name = 'universe'
)
SELECT * FROM trades WHERE ticker IN (SELECT ticker FROM u WHERE ticker <> '')
"""

LATEST_TRADES_SQL = f"""
WITH t AS ({_DEDUPED_TRADES}),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, seq DESC, trade_id DESC) AS rank FROM t)
SELECT ticker, rank, trade_id, ts, seq, price, volume FROM r WHERE rank <= 3
"""

SCHEDULED_POLL_SNAPSHOTS_SQL = f"""
WITH t AS (SELECT * FROM ({_DEDUPED_TRADES}) WHERE price IS NOT NULL),
days AS (SELECT DISTINCT ticker, CAST(ts AS DATE) AS d FROM t WHERE isodow(ts) <= 5),
polls AS (
  SELECT ticker, d, CAST(d AS TIMESTAMP) + to_hours(h) AS poll_time
  FROM days, (VALUES (10), (11), (14), (15)) AS v(h)
),
c AS (
  SELECT polls.ticker, polls.poll_time, t.ts, t.seq, t.price,
         row_number() OVER (PARTITION BY polls.ticker, polls.poll_time ORDER BY t.ts DESC, t.seq DESC, t.price DESC) AS rn
  FROM polls JOIN t ON t.ticker = polls.ticker AND CAST(t.ts AS DATE) = polls.d AND t.ts <= polls.poll_time
)
SELECT ticker, poll_time, ts AS time, price, seq FROM c WHERE rn = 1
"""

VENDOR_TRADE_BAR_DIFF_SQL = f"""
WITH t AS ({_DEDUPED_TRADES}),
tb AS (
  SELECT ticker, CAST(ts AS DATE) AS time,
         last(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS trade_close, sum(volume) AS trade_volume
  FROM t GROUP BY 1, 2
),
vd AS (SELECT DISTINCT * FROM daily_bars WHERE time IS NOT NULL),
vb AS (SELECT ticker, time, count(*) AS n, any_value(close) AS vc, any_value(volume) AS vv FROM vd GROUP BY ticker, time)
SELECT coalesce(vb.ticker, tb.ticker) AS ticker, coalesce(vb.time, tb.time) AS time,
       CASE WHEN n > 1 THEN NULL ELSE vc END AS vendor_close,
       CASE WHEN n > 1 THEN NULL ELSE vv END AS vendor_volume,
       trade_close, trade_volume,
       CASE WHEN n > 1 THEN 'conflict'
            WHEN vb.ticker IS NOT NULL AND tb.ticker IS NOT NULL THEN 'both'
            WHEN vb.ticker IS NOT NULL THEN 'vendor_only' ELSE 'trades_only' END AS status
FROM vb FULL OUTER JOIN tb ON vb.ticker = tb.ticker AND vb.time = tb.time
"""

SESSION_CALENDAR_SQL = f"""
WITH t AS ({_DEDUPED_TRADES}),
g AS (SELECT CAST(ts AS DATE) AS date, count(*) AS trades, count(DISTINCT ticker) AS tickers, sum(volume) AS volume
      FROM t GROUP BY 1)
SELECT date, trades, tickers, volume, isodow(date) <= 5 AS weekday FROM g
"""

TICKER_ACTIVITY_SPAN_SQL = f"""
WITH t AS ({_DEDUPED_TRADES})
SELECT ticker, min(CAST(ts AS DATE)) AS first_date, max(CAST(ts AS DATE)) AS last_date,
       count(DISTINCT CAST(ts AS DATE)) AS days, count(*) AS trades
FROM t GROUP BY ticker
"""

DAILY_ROLLUP_FROM_HOURLY_SQL = f"SELECT *, true AS matches FROM ({DAILY_BARS_FROM_TRADES_SQL})"

LANDED_VS_TRADE_HOURLY_DIFF_SQL = f"""
WITH l AS (SELECT file_name, line_no, line_id, regexp_replace(line, '\\r$', '') AS text FROM bar_files
           WHERE starts_with(file_name, 'daily/') AND line_no <> 1),
f AS (SELECT *, string_split(text, ',') AS fs FROM l WHERE trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''),
acc AS (
  SELECT try_cast(fs[1] AS TIMESTAMP) AS time, fs[7] AS ticker, line_id,
         CASE WHEN fs[5] = '' THEN NULL ELSE try_cast(fs[5] AS DOUBLE) END AS close,
         CASE WHEN fs[6] = '' THEN NULL ELSE try_cast(fs[6] AS DOUBLE) END AS volume
  FROM f
  WHERE len(fs) = 7 AND NOT contains(text, '"') AND fs[7] <> ''
    AND regexp_full_match(fs[1], '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') AND try_cast(fs[1] AS TIMESTAMP) IS NOT NULL
    AND (fs[2] = '' OR regexp_full_match(fs[2], '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?'))
    AND (fs[3] = '' OR regexp_full_match(fs[3], '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?'))
    AND (fs[4] = '' OR regexp_full_match(fs[4], '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?'))
    AND (fs[5] = '' OR regexp_full_match(fs[5], '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?'))
    AND (fs[6] = '' OR regexp_full_match(fs[6], '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?'))
),
landed AS (SELECT ticker, time, arg_max(close, line_id) AS landed_close, arg_max(volume, line_id) AS landed_volume
           FROM acc GROUP BY ticker, time),
dates AS (SELECT DISTINCT try_cast(regexp_extract(file_name, '^daily/daily_(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS DATE) AS d
          FROM bar_files WHERE regexp_matches(file_name, '^daily/daily_\\d{{4}}-\\d{{2}}-\\d{{2}}/')),
t AS (SELECT * FROM ({_DEDUPED_TRADES}) WHERE CAST(ts AS DATE) IN (SELECT d FROM dates)),
rebuilt AS (SELECT ticker, date_trunc('hour', ts) AS time,
                   last(price ORDER BY ts, seq) FILTER (WHERE price IS NOT NULL) AS trade_close, sum(volume) AS trade_volume
            FROM t GROUP BY 1, 2)
SELECT coalesce(landed.ticker, rebuilt.ticker) AS ticker, coalesce(landed.time, rebuilt.time) AS time,
       landed_close, landed_volume, trade_close, trade_volume,
       CASE WHEN landed.ticker IS NOT NULL AND rebuilt.ticker IS NOT NULL THEN 'both'
            WHEN landed.ticker IS NOT NULL THEN 'landed_only' ELSE 'trades_only' END AS status
FROM landed FULL OUTER JOIN rebuilt ON landed.ticker = rebuilt.ticker AND landed.time = rebuilt.time
"""

DEDUPE_TRADES_SQL = _DEDUPED_TRADES

