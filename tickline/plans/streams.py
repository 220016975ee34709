"""Streaming jobs run over the stored tables: each reads a table as a stream,
drains it with an available-now trigger into a keyed table under the shared
folder, and returns that table. Each job keeps its table and checkpoint in one fixed
folder per set of tables, so the next run resumes there and reads only what is new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.plans.bars import _DEDUPED_TRADES, _OHLCV
from tickline.plans.io import _field_ok, _lines_sql, _num
from tickline.plans.jobs import _symbols_sql
from tickline.plans.quotes import _VALID
from tickline.plans.screens import STEADY_GROWTH_SCREEN_SQL
from tickline.schemas import HOURLY_BAR_SCHEMA
from tickline.sources.symbols import symbol_list
from tickline.sources.tables import fresh_location, job_location, read_table, table_path
from tickline.streaming import jobs as stream_jobs
from tickline.streaming.io import parquet_stream


def _stream(spark, tables_dir, name):
    return parquet_stream(spark, table_path(tables_dir, name))


def _list(spark, tables_dir, name):
    return symbol_list(read_table(spark, tables_dir, "symbol_files"), name)


def quote_topic_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote messages streamed into the quote table; retry repeats dropped, malformed ones quarantined."""
    base = job_location(spark, "quote-load", tables_dir)
    stream_jobs.load_quote_topic(_stream(spark, tables_dir, "quote_messages"), f"{base}/table", f"{base}/quarantine", f"{base}/ckpt")
    return stream_jobs.quote_table(spark, f"{base}/table")


def latest_quote_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded quotes merged into a one-row-per-ticker current-quote table."""
    base = job_location(spark, "quote-upsert", tables_dir)
    stream_jobs.upsert_latest_quotes(_stream(spark, tables_dir, "quote_messages"), f"{base}/table", f"{base}/ckpt")
    return stream_jobs.current_quote_table(spark, f"{base}/table")


def landed_bar_file_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed hourly bar lines loaded into the bar table, bad lines set aside."""
    base = job_location(spark, "bar-load", tables_dir)
    stream_jobs.load_landed_bar_lines(_stream(spark, tables_dir, "bar_files"), f"{base}/table", f"{base}/rejects", f"{base}/ckpt")
    return stream_jobs.landed_bar_table(spark, f"{base}/table")


def live_latest_quote_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watched ticker's latest trade price, kept current from the tick stream."""
    base = job_location(spark, "live-quote", tables_dir)
    stream_jobs.live_latest_quotes(_stream(spark, tables_dir, "trades"), _list(spark, tables_dir, "watchlist"), f"{base}/table", f"{base}/ckpt")
    return stream_jobs.latest_quote_table(spark, f"{base}/table")


def live_hourly_bar_job(spark: SparkSession, tables_dir: str, lateness: str = "15 minutes") -> DataFrame:
    """Hourly bars of watched tickers streamed from ticks, written once each hour closes.

    How many trades came too late for their hour is stored per batch, to choose ``lateness`` by.
    """
    base = job_location(spark, f"live-hourly-{lateness.replace(' ', '-')}", tables_dir)
    stream_jobs.live_hourly_bars(_stream(spark, tables_dir, "trades"), _list(spark, tables_dir, "watchlist"), f"{base}/bars", f"{base}/ckpt", lateness, f"{base}/progress")
    return spark.read.schema(HOURLY_BAR_SCHEMA).parquet(f"{base}/bars")


def trade_stream_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars of universe tickers kept current from the tick stream."""
    base = job_location(spark, "stream-daily", tables_dir)
    stream_jobs.stream_daily_bars(_stream(spark, tables_dir, "trades"), _list(spark, tables_dir, "universe"), f"{base}/trades", f"{base}/table", f"{base}/ckpt")
    return stream_jobs.stream_bar_table(spark, f"{base}/table")


def trade_stream_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, first arrivals and late first arrivals of the tick stream per arrival hour."""
    base = job_location(spark, "ingest-counts", tables_dir)
    stream_jobs.ingest_counts(_stream(spark, tables_dir, "trades"), f"{base}/arrivals", f"{base}/table", f"{base}/ckpt")
    return stream_jobs.ingest_count_table(spark, f"{base}/table")


def quote_stream_dedup(spark: SparkSession, tables_dir: str, window_s: int = 3600) -> DataFrame:
    """Quote messages streamed into the table, dropping bodies repeated within ``window_s``."""
    base = job_location(spark, f"quote-dedup-{window_s}", tables_dir)
    stream_jobs.dedup_quote_stream(_stream(spark, tables_dir, "quote_messages"), f"{base}/arrivals", f"{base}/kept", f"{base}/ckpt", window_s)
    return stream_jobs.dedup_table(spark, f"{base}/kept")


def continuous_growth_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The steady-growth screen kept current as daily bars stream in."""
    base = job_location(spark, "continuous-screen", tables_dir)
    stream_jobs.continuous_screen(_stream(spark, tables_dir, "daily_bars"), f"{base}/state", f"{base}/ckpt")
    return stream_jobs.continuous_screen_table(spark, f"{base}/state")


def live_watchlist_poll_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote messages per watched ticker and poll time, published as the tick stream advances."""
    base = job_location(spark, "watchlist-polls", tables_dir)
    stream_jobs.live_poll_messages(_stream(spark, tables_dir, "trades"), _list(spark, tables_dir, "watchlist"), f"{base}/topic", f"{base}/ckpt")
    return stream_jobs.poll_topic(spark, f"{base}/topic")


def live_limit_alert_job(spark: SparkSession, tables_dir: str, limit_pct=10.0) -> DataFrame:
    """One alert per ticker and session as soon as a trade is ``limit_pct`` percent or more away from the last close.

    Such a move drops the ticker from the growth screen.
    """
    base, closes = job_location(spark, f"limit-alerts-{limit_pct}", tables_dir), fresh_location(spark, "last-closes")
    stream_jobs.last_closes(read_table(spark, tables_dir, "daily_bars")).write.parquet(closes)
    stream_jobs.live_limit_alerts(_stream(spark, tables_dir, "trades"), spark.read.parquet(closes), f"{base}/alerts", f"{base}/ckpt", float(limit_pct))
    return stream_jobs.alert_table(spark, f"{base}/alerts")


# DuckDB restatements over views named like the tables; used to check the plans.

LIVE_LIMIT_ALERT_SQL = """
WITH c AS (SELECT ticker, time, CASE WHEN count(close) = count(*) AND min(close) = max(close) AND isfinite(min(close)) AND min(close) > 0 THEN min(close) END AS last_close
           FROM daily_bars WHERE time IS NOT NULL GROUP BY ticker, time),
t AS (SELECT * FROM trades WHERE isfinite(price) AND received_at::DATE = ts::DATE),
m AS (SELECT t.ticker, ts::DATE AS session_date, ts AS time, price, last_close, round((price - last_close) * 100 / last_close, 2) AS move_pct, received_at, trade_id
      FROM t ASOF JOIN c ON t.ticker = c.ticker AND t.ts::DATE > c.time)
SELECT ticker, session_date, time, price, last_close, move_pct FROM m WHERE abs(move_pct) >= 10
QUALIFY row_number() OVER (PARTITION BY ticker, session_date ORDER BY received_at, trade_id) = 1
"""

QUOTE_TOPIC_LOAD_JOB_SQL = _VALID + " SELECT ticker, time, price, min(msg_id) AS msg_id FROM valid GROUP BY ticker, time, price"

LATEST_QUOTE_UPSERT_JOB_SQL = _VALID + """,
best AS (SELECT ticker, time, price, min(msg_id) AS msg_id FROM valid GROUP BY ticker, time, price),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY time DESC, price DESC) AS rn FROM best)
SELECT ticker, time, price, msg_id FROM r WHERE rn = 1
"""

LANDED_BAR_FILE_LOAD_JOB_SQL = f"""
WITH {_lines_sql('daily/')}
SELECT try_cast(fs[1] AS TIMESTAMP) AS time, {_num(2)} AS open, {_num(3)} AS high, {_num(4)} AS low,
       {_num(5)} AS close, {_num(6)} AS volume, fs[7] AS ticker, file_name, line_no
FROM f
WHERE len(fs) = 7 AND NOT contains(text, '"')
  AND regexp_full_match(fs[1], '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') AND try_cast(fs[1] AS TIMESTAMP) IS NOT NULL
  AND {_field_ok(2)} AND {_field_ok(3)} AND {_field_ok(4)} AND {_field_ok(5)} AND {_field_ok(6)} AND fs[7] <> ''
"""

LIVE_LATEST_QUOTE_JOB_SQL = f"""
WITH t AS (SELECT * FROM trades WHERE price IS NOT NULL AND ticker IN ({_symbols_sql('watchlist')})),
r AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ts DESC, seq DESC, price DESC) AS rn FROM t)
SELECT ticker, ts AS time, price, seq FROM r WHERE rn = 1
"""

TRADE_STREAM_DAILY_BARS_SQL = f"""
WITH t AS (SELECT * FROM ({_DEDUPED_TRADES}) WHERE ticker IN ({_symbols_sql('universe')}))
SELECT CAST(ts AS DATE) AS time, {_OHLCV}, ticker FROM t GROUP BY ticker, CAST(ts AS DATE)
"""

TRADE_STREAM_INGEST_COUNTS_SQL = f"""
WITH r AS (SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS rows FROM trades GROUP BY 1),
t AS ({_DEDUPED_TRADES}),
n AS (SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS new_trades,
             count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 900000000) AS late FROM t GROUP BY 1)
SELECT r.arrival_hour, rows, coalesce(new_trades, 0) AS new_trades, coalesce(late, 0) AS late
FROM r LEFT JOIN n USING (arrival_hour)
"""

# The continuously kept screen ends equal to the screen over every delivered bar.
CONTINUOUS_GROWTH_SCREEN_SQL = STEADY_GROWTH_SCREEN_SQL

QUOTE_STREAM_DEDUP_SQL = """
WITH o AS (SELECT *, lag(publish_time) OVER (PARTITION BY value ORDER BY publish_time, msg_id) AS prev FROM quote_messages)
SELECT msg_id, publish_time, value FROM o
WHERE prev IS NULL OR epoch_us(publish_time) - epoch_us(prev) > 3600000000
"""
