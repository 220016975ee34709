"""Jobs that mend stored history from the tick feed, and a report of tickers that move together."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators import peers, repair
from tickline.operators.selection import restrict_to_symbols, trailing_range
from tickline.plans.io import SESSION_LANDING_SCHEMA
from tickline.plans.jobs import _date, _symbols_sql, _trade_range, _universe, _watchlist
from tickline.schemas import BAR_COLUMNS
from tickline.sources import sinks
from tickline.sources.tables import fresh_location, job_location, read_table
from tickline.streaming.io import read_table_or_empty


def history_gap_fill_job(spark: SparkSession, tables_dir: str, as_of="2024-03-01", days=360, location=None) -> DataFrame:
    """The vendor's trailing history with its holes and unusable bars filled from trades; ``source`` tells which bar is whose.

    Sound vendor bars stay as they are. The history replaces the last one at a fixed location. Beside it, ``unfilled`` lists the
    tickers and session dates for which neither source has a bar.
    """
    universe = _universe(spark, tables_dir)
    vendor = trailing_range(restrict_to_symbols(read_table(spark, tables_dir, "daily_bars"), universe), as_of, days)
    sound = repair.sound_bars(vendor)
    # one row with the session dates, as few as the calendar has
    sessions = vendor.agg(F.collect_set("time").alias("dates"))
    expected = universe.join(F.broadcast(sessions)).select("ticker", F.explode("dates").alias("time"))
    gaps = expected.join(sound, ["ticker", "time"], "left_anti")
    trades = _trade_range(read_table(spark, tables_dir, "trades"), _date(as_of) - _dt.timedelta(days=days), _date(as_of))
    filled = sound.withColumn("source", F.lit("vendor")).unionByName(repair.bars_for_gaps(trades, gaps).withColumn("source", F.lit("trades")))
    location = location or job_location(spark, "filled-history", tables_dir)
    filled.write.mode("overwrite").parquet(f"{location}/history")
    history = spark.read.schema(filled.schema).parquet(f"{location}/history")
    expected.join(history, ["ticker", "time"], "left_anti").write.mode("overwrite").parquet(f"{location}/unfilled")
    return history.select(*BAR_COLUMNS, "source")


def late_trade_repair_job(spark: SparkSession, tables_dir: str, location=None) -> DataFrame:
    """Hourly bars with trades received after their session's landing at 16:00, as they should be now; those sessions are landed again, whole.

    ``location`` holds the session landing; a session that it doesn't have yet is landed too. Sessions without late trades, and those
    whose landed bars are right already, are not written, so a rerun changes nothing.
    """
    landing = f"{location or job_location(spark, 'repaired-sessions', tables_dir)}/bars"
    built, columns = fresh_location(spark, "late-trades"), SESSION_LANDING_SCHEMA.names
    repair.bars_with_late_trades(restrict_to_symbols(read_table(spark, tables_dir, "trades"), _universe(spark, tables_dir))).write.parquet(built)
    bars, landed = spark.read.parquet(built), read_table_or_empty(spark, landing, SESSION_LANDING_SCHEMA).select(*columns)
    late = bars.where("late_trades > 0")
    wrong = late.select(*columns).exceptAll(landed).select("session_date")
    new = bars.select("session_date").distinct().join(landed.select("session_date").distinct(), "session_date", "left_anti")
    # dates only: as few as the calendar has
    changed = [r[0] for r in wrong.union(new).distinct().collect()]
    if changed:
        sinks.land_session(bars.where(F.col("session_date").isin(changed)).select(*columns), landing)
    return late


def watchlist_peer_report_job(spark: SparkSession, tables_dir: str, n=10, min_days=60) -> DataFrame:
    """For each watched ticker, the universe tickers whose daily moves follow its own most closely: which holdings fall together."""
    bars = read_table(spark, tables_dir, "daily_bars")
    return peers.closest_peers(bars, _watchlist(spark, tables_dir), _universe(spark, tables_dir), int(n), int(min_days))


# DuckDB restatements over views named like the tables; used to check the plans.

_TRADE_ORDER = "ORDER BY ts, seq, trade_id"

HISTORY_GAP_FILL_SQL = f"""
WITH u AS ({_symbols_sql('universe')}),
v AS (SELECT * FROM daily_bars WHERE ticker IN (FROM u) AND time BETWEEN DATE '2024-03-01' - 360 AND DATE '2024-03-01'),
one AS (SELECT DISTINCT time, open, high, low, close, volume, ticker FROM v),
sound AS (SELECT * FROM one QUALIFY count(*) OVER (PARTITION BY ticker, time) = 1),
vendor AS (SELECT * FROM sound WHERE isfinite(close) AND close > 0 AND volume IS NOT NULL),
t AS (SELECT DISTINCT ON (trade_id) ts::DATE AS time, ticker, ts, seq, trade_id, volume, CASE WHEN isfinite(price) AND price > 0 THEN price END AS p
      FROM trades WHERE ticker IN (FROM u) AND ts::DATE IN (SELECT time FROM v)),
made AS (SELECT time, first(p {_TRADE_ORDER}) FILTER (WHERE p IS NOT NULL) AS open, max(p) AS high, min(p) AS low,
                last(p {_TRADE_ORDER}) FILTER (WHERE p IS NOT NULL) AS close, sum(volume) AS volume, ticker FROM t GROUP BY ticker, time)
SELECT *, 'vendor' AS source FROM vendor
UNION ALL SELECT *, 'trades' FROM made WHERE close IS NOT NULL AND (ticker, time) NOT IN (SELECT (ticker, time) FROM vendor)
"""

LATE_TRADE_REPAIR_SQL = f"""
WITH t AS (SELECT DISTINCT ON (trade_id) * FROM trades WHERE ticker IN ({_symbols_sql('universe')}) AND isodow(ts) <= 5 ORDER BY trade_id, received_at)
SELECT date_trunc('hour', ts) AS time, first(price {_TRADE_ORDER}) FILTER (WHERE price IS NOT NULL) AS open, max(price) AS high, min(price) AS low,
       last(price {_TRADE_ORDER}) FILTER (WHERE price IS NOT NULL) AS close, sum(volume) AS volume, ticker, any_value(ts::DATE) AS session_date,
       count(*) FILTER (WHERE received_at > ts::DATE + INTERVAL 16 HOUR) AS late_trades
FROM t GROUP BY ticker, date_trunc('hour', ts) HAVING late_trades > 0
"""

WATCHLIST_PEER_REPORT_SQL = f"""
WITH c AS (SELECT ticker, time, min(close) AS close FROM daily_bars WHERE time IS NOT NULL GROUP BY ticker, time
           HAVING count(close) = count(*) AND min(close) = max(close) AND isfinite(min(close)) AND min(close) > 0),
m AS (SELECT ticker, time, (close - lag(close) OVER w) * 100 / lag(close) OVER w AS move FROM c WINDOW w AS (PARTITION BY ticker ORDER BY time)),
p AS (SELECT a.ticker, b.ticker AS peer, corr(a.move, b.move) AS correlation, count(*) AS days FROM m a JOIN m b USING (time)
      WHERE a.move IS NOT NULL AND b.move IS NOT NULL AND a.ticker <> b.ticker AND a.ticker IN ({_symbols_sql('watchlist')}) AND b.ticker IN ({_symbols_sql('universe')})
      GROUP BY a.ticker, b.ticker HAVING count(*) >= 60 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move))
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS rank, peer, correlation, days FROM p QUALIFY rank <= 10
"""
