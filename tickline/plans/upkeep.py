"""Jobs that bring stored data up to date and repair it, instead of building it anew."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.times import timestamp_literal
from tickline.operators import bars as bar_ops
from tickline.operators import quotes as quote_ops
from tickline.operators.selection import trailing_range
from tickline.plans.io import _field_ok, _lines_sql, _num
from tickline.plans.jobs import _date, _symbols_sql, _trade_range, _universe, _watchlist
from tickline.plans.quotes import _VALID
from tickline.schemas import BAR_COLUMNS
from tickline.sources import sinks
from tickline.sources.bar_csv import accepted_hourly_lines, judged_session_lines, read_bar_lines
from tickline.sources.symbols import read_symbols
from tickline.sources.tables import fresh_location, job_location, read_table


def roll_history_forward(snapshot: str, lines: DataFrame, base_date, as_of, days: int = 360) -> None:
    """Add the sessions landed after ``base_date`` up to ``as_of`` to the stored history, and drop what is older than ``days`` days.

    ``lines`` are those of landed hourly files. Months that neither gain nor lose bars are left as they are, and a rerun
    with the same dates changes nothing.
    """
    base_date, as_of = _date(base_date), _date(as_of)
    hourly = accepted_hourly_lines(lines, "daily/")[0]
    since, until = timestamp_literal(base_date + _dt.timedelta(days=1)), timestamp_literal(as_of + _dt.timedelta(days=1))
    daily = bar_ops.daily_from_landed_hours(hourly.where((F.col("time") >= since) & (F.col("time") < until)))
    sinks.roll_snapshot(snapshot, daily, as_of - _dt.timedelta(days=days), base_date, as_of)


def history_roll_forward_job(spark: SparkSession, tables_dir: str, base_date="2024-02-23", as_of="2024-03-01", days=360, snapshot=None) -> DataFrame:
    """The ``days``-day history brought from ``base_date`` up to ``as_of`` with the session files landed since.

    ``snapshot`` is the stored history to roll, partitioned by month. Without one, the vendor's bars up to ``base_date`` are
    stored at this job's fixed location first.
    """
    if snapshot is None:
        snapshot = f"{job_location(spark, 'rolling-history', tables_dir)}/snapshot"
        span = days - (_date(as_of) - _date(base_date)).days
        vendor = trailing_range(read_table(spark, tables_dir, "daily_bars"), base_date, span).select(*BAR_COLUMNS).distinct()
        vendor.withColumn("month", F.trunc("time", "month")).hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(snapshot)
    roll_history_forward(snapshot, read_table(spark, tables_dir, "bar_files"), base_date, as_of, int(days))
    return sinks.read_landing(spark, snapshot, sinks.SNAPSHOT_SCHEMA).select(*BAR_COLUMNS)


def missed_quote_backfill_job(
    spark: SparkSession, tables_dir: str, from_date="2024-01-02", to_date="2024-03-01", format="parquet", **topic
) -> DataFrame:
    """Find the scheduled quotes of watched tickers that never reached the topic, and publish them.

    The topic holds the stored messages and what this job sent before, so a rerun finds nothing to send. ``format`` and the options in
    ``topic`` name where to publish, such as ``format="kafka", topic="quotes"``; without options it is this job's own folder.
    """
    if not topic:
        topic = {"path": f"{job_location(spark, 'missed-quotes', tables_dir)}/topic"}
    trades = _trade_range(read_table(spark, tables_dir, "trades"), _date(from_date), _date(to_date))
    due = quote_ops.scheduled_quotes(trades, _watchlist(spark, tables_dir))
    sent = read_table(spark, tables_dir, "quote_messages").select("value").unionByName(sinks.read_topic(spark, format, **topic))
    found = fresh_location(spark, "missed-quotes")
    missing = quote_ops.encode_quotes(quote_ops.unpublished(due, sent))
    missing.select("ticker", "time", "poll_time", "price", "value").write.parquet(found)
    missing = spark.read.parquet(found)
    sinks.publish_quotes(missing, format, **topic)
    return missing


def landed_session_audit_job(spark: SparkSession, tables_dir: str, bar_files=None, symbol_file=None, location=None) -> DataFrame:
    """Per landed session: its files, good, bad and stale lines, and how its symbols differ from the universe.

    ``bar_files`` and ``symbol_file`` are paths of the landed CSV files and of the universe's text file; without them, the tables that hold their
    lines are read. The missing symbols of each session are listed beside the counts.
    """
    lines = read_bar_lines(spark, bar_files) if bar_files else read_table(spark, tables_dir, "bar_files")
    universe = (read_symbols(spark, symbol_file) if symbol_file else _universe(spark, tables_dir)).select("ticker").distinct()
    judged = judged_session_lines(lines)
    kind = lambda name: F.col("kind") == name
    counts = judged.groupBy("session_date").agg(
        F.count_distinct("file_name").alias("files"), F.count_if(kind("good") & (F.col("line_no") == 1)).alias("headerless"),
        F.count_if(kind("good")).alias("good_lines"), F.count_if(kind("bad")).alias("bad_lines"),
        F.count_if(kind("good") & (F.col("date") != F.col("session_date"))).alias("stale_lines"),
    )
    landed = judged.where(kind("good")).groupBy("session_date", "ticker").agg(F.bool_or(F.col("date") == F.col("session_date")).alias("own"))
    unknown = landed.join(universe, "ticker", "left_anti").groupBy("session_date").agg(F.count(F.lit(1)).alias("unknown_symbols"))
    # the list names every symbol that a session lacks; the sessions are as few as the calendar has
    sessions = counts.agg(F.collect_set("session_date").alias("sessions"))
    expected = universe.join(F.broadcast(sessions)).select("ticker", F.explode("sessions").alias("session_date"))
    listed = f"{location or job_location(spark, 'session-audit', tables_dir)}/missing_symbols"
    expected.join(landed.where("own"), ["session_date", "ticker"], "left_anti").write.mode("overwrite").parquet(listed)
    missing = spark.read.parquet(listed).groupBy("session_date").agg(F.count(F.lit(1)).alias("missing_symbols"))
    whole = counts.join(missing, "session_date", "left").join(unknown, "session_date", "left")
    return whole.select(*counts.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("missing_symbols", "unknown_symbols")])


# DuckDB restatements over views named like the tables; used to check the plans.

HISTORY_ROLL_FORWARD_SQL = f"""
WITH {_lines_sql('daily/')},
h AS (SELECT fs[7] AS ticker, try_cast(fs[1] AS TIMESTAMP) AS ts, {_num(2)} AS open, {_num(3)} AS high, {_num(4)} AS low, {_num(5)} AS close, {_num(6)} AS volume, line_id
      FROM f WHERE len(fs) = 7 AND NOT contains(text, '"') AND regexp_full_match(fs[1], '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
        AND {_field_ok(2)} AND {_field_ok(3)} AND {_field_ok(4)} AND {_field_ok(5)} AND {_field_ok(6)} AND fs[7] <> ''),
kept AS (SELECT * FROM h WHERE ts >= DATE '2024-02-24' AND ts < DATE '2024-03-02' QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY line_id DESC) = 1)
SELECT DISTINCT time, open, high, low, close, volume, ticker FROM daily_bars WHERE time BETWEEN DATE '2024-03-01' - 360 AND DATE '2024-02-23'
UNION ALL
SELECT ts::DATE, arg_min(open, ts) FILTER (WHERE open IS NOT NULL), max(high), min(low), arg_max(close, ts) FILTER (WHERE close IS NOT NULL), sum(volume), ticker
FROM kept GROUP BY ticker, ts::DATE
"""

MISSED_QUOTE_BACKFILL_SQL = _VALID + f""",
t AS (SELECT * FROM trades WHERE isfinite(price) AND ts::DATE BETWEEN DATE '2024-01-02' AND DATE '2024-03-01' AND isodow(ts) <= 5
      AND ticker IN ({_symbols_sql('watchlist')})),
p AS (SELECT t.*, ts::DATE + to_hours(h) AS poll_time FROM t, unnest([10, 11, 14, 15]) u(h) WHERE ts <= ts::DATE + to_hours(h)
      QUALIFY row_number() OVER (PARTITION BY ticker, ts::DATE, h ORDER BY ts DESC, seq DESC, price DESC) = 1)
SELECT ticker, date_trunc('second', ts) AS time, min(poll_time) AS poll_time, arg_min(price, poll_time) AS price FROM p
WHERE NOT EXISTS (FROM valid v WHERE v.ticker = p.ticker AND v.time = date_trunc('second', p.ts)) GROUP BY ALL
"""

LANDED_SESSION_AUDIT_SQL = f"""
WITH u AS ({_symbols_sql('universe')}),
l AS (SELECT file_name, line_no, try_cast(regexp_extract(file_name, '^daily/daily_(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 1) AS DATE) AS session_date,
             regexp_replace(line, '\\r$', '') AS text, string_split(text, ',') AS fs FROM bar_files),
g AS (SELECT *, coalesce(len(fs) = 7 AND NOT contains(text, '"') AND regexp_full_match(fs[1], '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
             AND try_cast(fs[1] AS TIMESTAMP) IS NOT NULL AND {_field_ok(2)} AND {_field_ok(3)} AND {_field_ok(4)} AND {_field_ok(5)} AND {_field_ok(6)}
             AND fs[7] <> '', false) AS good FROM l WHERE session_date IS NOT NULL),
own AS (SELECT DISTINCT session_date, fs[7] AS ticker FROM g WHERE good AND try_cast(fs[1] AS TIMESTAMP)::DATE = session_date AND fs[7] IN (FROM u))
SELECT session_date, count(DISTINCT file_name) AS files, count(*) FILTER (WHERE good AND line_no = 1) AS headerless, count(*) FILTER (WHERE good) AS good_lines,
       count(*) FILTER (WHERE NOT good AND line_no > 1 AND NOT regexp_full_match(text, '\\s*')) AS bad_lines,
       count(*) FILTER (WHERE good AND try_cast(fs[1] AS TIMESTAMP)::DATE <> session_date) AS stale_lines,
       (SELECT count(*) FROM u) - (SELECT count(*) FROM own WHERE own.session_date = g.session_date) AS missing_symbols,
       count(DISTINCT fs[7]) FILTER (WHERE good AND fs[7] NOT IN (FROM u)) AS unknown_symbols
FROM g GROUP BY session_date
"""
