"""Screen jobs over vendor daily bars and bars built from the tick feed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.functions.moves import pct_change
from tickline.functions.times import timestamp_literal
from tickline.operators import bars as bar_ops
from tickline.operators import screen as screen_ops
from tickline.operators.segments import windows_as_of
from tickline.operators.selection import restrict_to_symbols, sql_over_tables
from tickline.schemas import SCREEN_COLUMNS
from tickline.sources.sinks import save_result
from tickline.sources.symbols import symbol_list
from tickline.sources.tables import fresh_location, read_table


def steady_growth_screen(spark: SparkSession, tables_dir: str, limit_pct=10.0, min_gain=0.0, floor=2000.0) -> DataFrame:
    """Every daily bar of tickers that never moved ``limit_pct``% in one bar, ended
    above their first close and always traded more than ``floor`` shares."""
    bars = read_table(spark, tables_dir, "daily_bars")
    return screen_ops.steady_growth_screen(bars, limit_pct, min_gain, floor)


def screen_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ticker with the screen's inputs and its three verdicts."""
    return screen_ops.screen_feature_table(read_table(spark, tables_dir, "daily_bars"))


def bar_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily bar with the previous close and the absolute percent move."""
    return screen_ops.moves_table(read_table(spark, tables_dir, "daily_bars"))


def preview_screen(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` screen rows by ticker, then time: what is shown before saving."""
    result = steady_growth_screen(spark, tables_dir)
    order = [F.col("ticker").asc(), F.col("time").asc_nulls_first()]
    top = result.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "time",
        "ticker",
        "close",
        "min_volume",
    )


def quarterly_growth_screen(
    spark: SparkSession, tables_dir: str, as_of="2024-03-01", months=3, limit_pct=10.0, floor=1000.0
) -> DataFrame:
    """The quarterly variant of the screen: last three months, positive average move,
    no move above ``limit_pct``, volume at least ``floor``."""
    bars = read_table(spark, tables_dir, "daily_bars")
    return screen_ops.quarterly_growth_screen(bars, as_of, months, limit_pct, floor)


def screen_threshold_sweep(
    spark: SparkSession, tables_dir: str, limits=(5.0, 7.0, 10.0, 15.0), floors=(1000.0, 2000.0, 5000.0)
) -> DataFrame:
    """How many tickers and bars pass under each pair of move limit and volume floor.

    Features are computed once; every grid pair is a pair of conditional counts in
    one aggregation, unpivoted to one row per pair.
    """
    bars = read_table(spark, tables_dir, "daily_bars")
    features = screen_ops.screen_features(screen_ops.collapse_bars(bars))
    per_ticker = features.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.first("max_diff_close").alias("max_diff_close"),
        F.first("trending").alias("trending"),
        F.first("min_volume").alias("min_volume"),
        F.first("ticker_conflict").alias("ticker_conflict"),
    )
    aggs = []
    pairs = [(float(lim), float(fl)) for lim in limits for fl in floors]
    for i, (lim, fl) in enumerate(pairs):
        ok = screen_ops.passes(lim, 0.0, fl)
        aggs.append(F.count_if(ok).alias(f"t{i}"))
        aggs.append(F.coalesce(F.sum(F.when(ok, F.col("n_bars"))), F.lit(0)).cast("bigint").alias(f"r{i}"))
    counts = per_ticker.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(lim).alias("limit_pct"),
                F.lit(fl).alias("floor"),
                F.col(f"t{i}").cast("bigint").alias("passing_tickers"),
                F.col(f"r{i}").alias("passing_rows"),
            )
            for i, (lim, fl) in enumerate(pairs)
        ]
    )
    return counts.select(F.inline(rows))


def _weekly_windows(spark: SparkSession, tables_dir: str, from_date, to_date, days: int, horizon: int | None = None) -> DataFrame:
    """Screen features per ticker and Friday of a range, over the ``days`` days up to that Friday."""
    collapsed = screen_ops.collapse_bars(read_table(spark, tables_dir, "daily_bars"))
    return windows_as_of(collapsed, screen_ops.fridays(from_date, to_date), days, horizon)


def screen_history_by_week(spark: SparkSession, tables_dir: str, from_date="2023-12-01", to_date="2024-03-01", days=360) -> DataFrame:
    """The tickers that passed the 360-day screen on each Friday of a range."""
    windows = _weekly_windows(spark, tables_dir, from_date, to_date, days)
    return windows.where(screen_ops.passes()).select("as_of", "ticker", "n_bars", "min_volume")


def screen_membership_changes(spark: SparkSession, tables_dir: str, from_date="2023-12-01", to_date="2024-03-01", days=360) -> DataFrame:
    """Tickers that entered or left the screen from one Friday to the next."""
    as_ofs = screen_ops.fridays(from_date, to_date)
    if len(as_ofs) < 2:
        return spark.createDataFrame([], "as_of date, ticker string, change string")
    passing = _weekly_windows(spark, tables_dir, from_date, to_date, days).where(screen_ops.passes()).select("as_of", "ticker")
    now = passing.withColumn("_now", F.lit(True))
    before = passing.where(F.col("as_of") < F.lit(as_ofs[-1])).select(
        F.date_add("as_of", 7).alias("as_of"), "ticker", F.lit(True).alias("_before")
    )
    both = now.join(before, ["as_of", "ticker"], "full_outer").where(F.col("as_of") > F.lit(as_ofs[0]))
    change = F.when(F.col("_now").isNull(), F.lit("left")).when(F.col("_before").isNull(), F.lit("entered"))
    return both.select("as_of", "ticker", change.alias("change")).where(F.col("change").isNotNull())


def screen_forward_returns(
    spark: SparkSession, tables_dir: str, from_date="2023-09-01", to_date="2024-01-26", horizon=20, days=360
) -> DataFrame:
    """Backtest: for each Friday's passing tickers, the percent change of close
    from the last bar on or before the Friday to the ``horizon``-th bar after it."""
    passing = _weekly_windows(spark, tables_dir, from_date, to_date, days, horizon).where(screen_ops.passes())
    return passing.select("as_of", "ticker", "base", "future", pct_change("future", "base").alias("ret_pct"))


def screen_backtest_report_job(
    spark: SparkSession, tables_dir: str, from_date="2023-09-01", to_date="2024-01-26", horizon=20, days=360
) -> DataFrame:
    """Whether the screen beats the market: per Friday, the mean later return of its picks beside that of all tickers.

    A ticker has no return if either close is missing, not a number or in doubt.
    """
    windows = _weekly_windows(spark, tables_dir, from_date, to_date, days, horizon)
    change = F.nanvl(pct_change("future", "base"), F.lit(None).cast("double"))
    scored = windows.select("as_of", screen_ops.passes().alias("picked"), change.alias("change"))
    return scored.groupBy("as_of").agg(
        F.count_if("picked").alias("picks"), F.avg(F.when(F.col("picked"), F.col("change"))).alias("pick_return"), F.avg("change").alias("market_return")
    )


def screen_from_trades(
    spark: SparkSession, tables_dir: str, as_of="2024-03-01", days=360, limit_pct=10.0, min_gain=0.0, floor=2000.0
) -> DataFrame:
    """Daily bars built from the tick feed for universe tickers over ``days`` days, then screened."""
    trades = read_table(spark, tables_dir, "trades")
    universe = symbol_list(read_table(spark, tables_dir, "symbol_files"), "universe")
    as_of_d = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = as_of_d - _dt.timedelta(days=days)
    in_range = trades.where(
        (F.col("ts") >= timestamp_literal(start))
        & (F.col("ts") < timestamp_literal(as_of_d + _dt.timedelta(days=1)))
    )
    bars = bar_ops.daily_bars(restrict_to_symbols(in_range, universe))
    return screen_ops.steady_growth_screen(bars, limit_pct, min_gain, floor, unique_keys=True)


def daily_top_movers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` tickers with the largest absolute close-to-close move on each date."""
    moves = screen_ops.moves_table(read_table(spark, tables_dir, "daily_bars"), dated_only=True)
    ranked = moves.where(
        F.col("diff_close").isNotNull() & ~F.isnan("diff_close")
    ).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("time").orderBy(F.col("diff_close").desc(), F.col("ticker").asc())),
    )
    return ranked.where(F.col("rank") <= n).select(
        "time", F.col("rank").cast("int").alias("rank"), "ticker", F.col("diff_close").alias("move")
    )



MONTHLY_RANGE_SQL = """
SELECT ticker, CAST(date_trunc('MONTH', time) AS DATE) AS month, min(low) AS low, max(high) AS high, count(DISTINCT time) AS sessions
FROM {stock_info} GROUP BY ALL
"""


def sql_over_named_tables(spark: SparkSession, tables_dir: str, sql: str = MONTHLY_RANGE_SQL, tables=(("stock_info", "daily_bars"),)) -> DataFrame:
    """One SQL statement over tables named by the caller; by default each ticker's monthly price range."""
    return sql_over_tables(spark, sql, **{name: read_table(spark, tables_dir, table) for name, table in tables})


def screen_connector_save(spark: SparkSession, tables_dir: str, format: str = "parquet", **options) -> DataFrame:
    """Save the screen's result through a connector and read it back the same way.

    Without options it goes to a new folder; a warehouse connector takes its table and staging bucket here.
    """
    options = options or {"path": fresh_location(spark, "saved-screen")}
    save_result(screen_ops.steady_growth_screen(read_table(spark, tables_dir, "daily_bars")), format, **options)
    return spark.read.format(format).options(**options).load().select(*SCREEN_COLUMNS)


# The steady-growth screen restated in DuckDB SQL over a ``daily_bars`` view; used
# to check the DataFrame plan. Rounding goes through DECIMAL so that it is half up
# on the decimal text, as Spark rounds doubles.
STEADY_GROWTH_SCREEN_SQL = """
WITH d AS (SELECT DISTINCT time, open, high, low, close, volume, ticker FROM daily_bars),
bad AS (SELECT DISTINCT ticker FROM d GROUP BY ticker, time HAVING count(*) > 1),
m AS (
  SELECT d.*,
         lag(close) OVER w AS lag_close,
         first_value(close) OVER wa AS first_close,
         last_value(close) OVER wa AS last_close
  FROM d WHERE ticker NOT IN (SELECT ticker FROM bad)
  WINDOW w AS (PARTITION BY ticker ORDER BY time ASC NULLS FIRST),
         wa AS (PARTITION BY ticker ORDER BY time ASC NULLS FIRST
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
r AS (SELECT *, (close - lag_close) * 100 / nullif(lag_close, 0) AS raw FROM m),
mv AS (
  SELECT *, abs(CASE WHEN isnan(raw) THEN raw ELSE round(raw::DECIMAL(38,10), 2)::DOUBLE END) AS diff_close
  FROM r
),
f AS (
  SELECT *, max(diff_close) OVER (PARTITION BY ticker) AS max_diff_close,
            min(volume) OVER (PARTITION BY ticker) AS min_volume
  FROM mv
)
SELECT time, ticker, close, min_volume FROM f
WHERE max_diff_close < 10 AND last_close - first_close > 0 AND NOT isnan(last_close - first_close) AND min_volume > 2000
"""


def _features_sql(source: str, partition: str = "ticker", bars: str = "true") -> str:
    """DuckDB CTEs ``feat`` (per bar) over ``source``: collapsed bars of conflict-free
    groups with lag_close, diff_close, first/last close, max_diff_close and min_volume."""
    return f"""
d AS (SELECT DISTINCT * FROM ({source})),
dc AS (SELECT *, count(*) OVER (PARTITION BY {partition}, time) AS _versions FROM d),
dk AS (SELECT * EXCLUDE (_versions, _worst) FROM (
         SELECT *, max(_versions) OVER (PARTITION BY {partition}) AS _worst FROM dc) WHERE _worst = 1),
m AS (
  SELECT dk.*, lag(close) OVER w AS lag_close,
         first_value(close) OVER wa AS first_close, last_value(close) OVER wa AS last_close
  FROM dk WHERE {bars}
  WINDOW w AS (PARTITION BY {partition} ORDER BY time ASC NULLS FIRST),
         wa AS (PARTITION BY {partition} ORDER BY time ASC NULLS FIRST
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
r AS (SELECT *, (close - lag_close) * 100 / nullif(lag_close, 0) AS raw FROM m),
mv AS (SELECT *, abs(CASE WHEN isnan(raw) THEN raw ELSE round(raw::DECIMAL(38,10), 2)::DOUBLE END) AS diff_close FROM r),
feat AS (
  SELECT *, max(diff_close) OVER (PARTITION BY {partition}) AS max_diff_close,
            min(volume) OVER (PARTITION BY {partition}) AS min_volume,
            last_close - first_close AS trending,
            count(*) OVER (PARTITION BY {partition}) AS n_bars
  FROM mv
)"""


_DAILY = "SELECT time, open, high, low, close, volume, ticker FROM daily_bars"

BAR_MOVES_SQL = f"WITH {_features_sql(_DAILY)} SELECT ticker, time, close, lag_close, diff_close FROM feat"

SCREEN_FEATURE_TABLE_SQL = f"""
WITH {_features_sql(_DAILY)},
ok AS (
  SELECT ticker, any_value(max_diff_close) AS max_diff_close, any_value(first_close) AS first_close,
         any_value(last_close) AS last_close, any_value(trending) AS trending, any_value(min_volume) AS min_volume
  FROM feat GROUP BY ticker
),
n AS (SELECT ticker, count(*) AS n_bars FROM d GROUP BY ticker)
SELECT n.ticker, n.n_bars, ok.ticker IS NULL AS conflict, max_diff_close, first_close, last_close, trending, min_volume,
       CASE WHEN ok.ticker IS NULL THEN NULL ELSE coalesce(max_diff_close < 10, false) END AS stable,
       CASE WHEN ok.ticker IS NULL THEN NULL ELSE coalesce(trending > 0 AND NOT isnan(trending), false) END AS rising,
       CASE WHEN ok.ticker IS NULL THEN NULL ELSE coalesce(min_volume > 2000, false) END AS liquid,
       CASE WHEN ok.ticker IS NULL THEN NULL
            ELSE coalesce(max_diff_close < 10, false) AND coalesce(trending > 0 AND NOT isnan(trending), false)
                 AND coalesce(min_volume > 2000, false) END AS passes
FROM n LEFT JOIN ok USING (ticker)
"""

PREVIEW_SCREEN_SQL = f"""
WITH s AS ({STEADY_GROWTH_SCREEN_SQL})
SELECT row_number() OVER (ORDER BY ticker, time NULLS FIRST) AS rank, time, ticker, close, min_volume
FROM s ORDER BY ticker, time NULLS FIRST LIMIT 20
"""


SQL_OVER_NAMED_TABLES_SQL = """
SELECT ticker, date_trunc('month', time)::DATE AS month, min(low) AS low, max(high) AS high, count(DISTINCT time) AS sessions
FROM daily_bars GROUP BY ALL
"""

DAILY_TOP_MOVERS_SQL = f"""
WITH {_features_sql(_DAILY, bars="time IS NOT NULL")},
ranked AS (
  SELECT time, ticker, diff_close AS move,
         row_number() OVER (PARTITION BY time ORDER BY diff_close DESC, ticker ASC) AS rank
  FROM feat WHERE diff_close IS NOT NULL AND NOT isnan(diff_close)
)
SELECT time, rank, ticker, move FROM ranked WHERE rank <= 10
"""

SCREEN_THRESHOLD_SWEEP_SQL = f"""
WITH {_features_sql(_DAILY)},
t AS (SELECT ticker, any_value(max_diff_close) AS mx, any_value(trending) AS tr, any_value(min_volume) AS mv,
             count(*) AS n FROM feat GROUP BY ticker),
g AS (SELECT l::DOUBLE AS limit_pct, f::DOUBLE AS floor FROM (VALUES (5), (7), (10), (15)) a(l), (VALUES (1000), (2000), (5000)) b(f))
SELECT limit_pct, floor,
       count(t.ticker) FILTER (WHERE mx < limit_pct AND tr > 0 AND NOT isnan(tr) AND mv > floor) AS passing_tickers,
       coalesce(sum(n) FILTER (WHERE mx < limit_pct AND tr > 0 AND NOT isnan(tr) AND mv > floor), 0) AS passing_rows
FROM g LEFT JOIN t ON true GROUP BY limit_pct, floor
"""

QUARTERLY_GROWTH_SCREEN_SQL = """
WITH cut AS (SELECT * FROM daily_bars WHERE time BETWEEN DATE '2023-12-01' AND DATE '2024-03-01'),
d AS (SELECT DISTINCT * FROM cut),
bad AS (SELECT DISTINCT ticker FROM d GROUP BY ticker, time HAVING count(*) > 1),
m AS (SELECT d.*, lag(close) OVER (PARTITION BY ticker ORDER BY time) AS prev FROM d
      WHERE ticker NOT IN (SELECT ticker FROM bad)),
r AS (SELECT *, (close - prev) * 100 / nullif(prev, 0) AS raw FROM m),
mv AS (SELECT *, CASE WHEN isnan(raw) THEN raw ELSE round(raw::DECIMAL(38,10), 2)::DOUBLE END AS s FROM r),
t AS (
  SELECT ticker, count(s) AS n, count(*) FILTER (WHERE isnan(s)) AS nans,
         sum(CASE WHEN NOT isnan(s) THEN s::DECIMAL(38,2) END) AS total, max(abs(s)) AS mx, min(volume) AS min_volume
  FROM mv GROUP BY ticker
)
SELECT mv.time, mv.ticker, mv.close, t.min_volume FROM mv JOIN t USING (ticker)
WHERE t.n > 0 AND t.nans = 0 AND t.total > 0 AND t.mx <= 10 AND t.min_volume >= 1000
"""

SCREEN_HISTORY_BY_WEEK_SQL = f"""
WITH fr AS (SELECT CAST(f AS DATE) AS as_of FROM generate_series(DATE '2023-12-01', DATE '2024-03-01', INTERVAL 1 DAY) g(f)
            WHERE isodow(f) = 5),
src AS (SELECT fr.as_of, b.* FROM fr JOIN daily_bars b ON b.time BETWEEN fr.as_of - INTERVAL 360 DAY AND fr.as_of),
{_features_sql("SELECT * FROM src", "as_of, ticker")}
SELECT as_of, ticker, count(*) AS n_bars, any_value(min_volume) AS min_volume FROM feat
WHERE max_diff_close < 10 AND trending > 0 AND NOT isnan(trending) AND min_volume > 2000
GROUP BY as_of, ticker
"""


def _weekly_passes_sql(from_date: str, to_date: str) -> str:
    """CTEs ending in ``pass``: (as_of, ticker, base, last_time) for each Friday's passing tickers."""
    return f"""WITH fr AS (SELECT CAST(f AS DATE) AS as_of
            FROM generate_series(DATE '{from_date}', DATE '{to_date}', INTERVAL 1 DAY) g(f) WHERE isodow(f) = 5),
src AS (SELECT fr.as_of, b.* FROM fr JOIN daily_bars b ON b.time BETWEEN fr.as_of - INTERVAL 360 DAY AND fr.as_of),
{_features_sql("SELECT * FROM src", "as_of, ticker")},
pass AS (SELECT as_of, ticker, any_value(last_close) AS base, max(time) AS last_time FROM feat
         WHERE max_diff_close < 10 AND trending > 0 AND NOT isnan(trending) AND min_volume > 2000 GROUP BY as_of, ticker)"""


SCREEN_MEMBERSHIP_CHANGES_SQL = _weekly_passes_sql("2023-12-01", "2024-03-01") + """,
prev AS (SELECT as_of + INTERVAL 7 DAY AS as_of, ticker FROM pass WHERE as_of < (SELECT max(as_of) FROM fr))
SELECT CAST(coalesce(p.as_of, q.as_of) AS DATE) AS as_of, coalesce(p.ticker, q.ticker) AS ticker,
       CASE WHEN p.ticker IS NULL THEN 'left' ELSE 'entered' END AS change
FROM pass p FULL OUTER JOIN prev q ON p.as_of = q.as_of AND p.ticker = q.ticker
WHERE (p.ticker IS NULL OR q.ticker IS NULL) AND coalesce(p.as_of, q.as_of) > (SELECT min(as_of) FROM fr)
"""

SCREEN_FORWARD_RETURNS_SQL = _weekly_passes_sql("2023-09-01", "2024-01-26") + """,
dated AS (SELECT ticker, time, CASE WHEN count(DISTINCT close) <= 1 AND count(close) IN (0, count(*)) THEN min(close) END AS close
          FROM daily_bars WHERE time IS NOT NULL GROUP BY ticker, time),
idx AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY time) AS i FROM dated)
SELECT p.as_of, p.ticker, p.base, f.close AS future,
       (f.close - p.base) * 100 / nullif(p.base, 0) AS ret_pct
FROM pass p JOIN idx b ON b.ticker = p.ticker AND b.time = p.last_time
LEFT JOIN idx f ON f.ticker = p.ticker AND f.i = b.i + 20
"""

SCREEN_BACKTEST_REPORT_SQL = _weekly_passes_sql("2023-09-01", "2024-01-26") + """,
dated AS (SELECT ticker, time, CASE WHEN count(DISTINCT close) <= 1 AND count(close) IN (0, count(*)) AND NOT isnan(min(close)) THEN min(close) END AS close
          FROM daily_bars WHERE time IS NOT NULL GROUP BY ticker, time),
idx AS (SELECT *, lead(close, 20) OVER (PARTITION BY ticker ORDER BY time) AS future FROM dated),
w AS (SELECT fr.as_of, i.ticker, arg_max(i.time, i.time) AS time FROM fr JOIN idx i ON i.time BETWEEN fr.as_of - INTERVAL 360 DAY AND fr.as_of GROUP BY ALL),
ret AS (SELECT w.as_of, w.ticker, (i.future - i.close) * 100 / nullif(i.close, 0) AS change FROM w JOIN idx i USING (ticker, time))
SELECT ret.as_of, count(p.ticker) AS picks, avg(change) FILTER (WHERE p.ticker IS NOT NULL) AS pick_return, avg(change) AS market_return
FROM ret LEFT JOIN pass p ON p.as_of = ret.as_of AND p.ticker = ret.ticker GROUP BY ret.as_of
"""
