"""The steady-growth screen and its building blocks.

Per ticker, bars ordered by time (NULL first) with closes ``c1..cn``:

* move ``m_i = abs(round((c_i - c_{i-1}) * 100 / c_{i-1}, 2))`` for ``i >= 2``;
* stable: the largest non-NULL move is under ``limit_pct`` (no move fails, NaN
  counts as the largest);
* rising: ``cn - c1 > min_gain`` (NULLs are not skipped, so a NULL end fails);
* liquid: the smallest non-NULL volume is above ``floor``.

A passing ticker keeps every one of its bars, a failing one none. Identical
repeated rows count once; a ticker with two different rows for one time fails.

Plan shape: one aggregation per ``(ticker, time)`` collapses repeats map-side
and flags conflicts, then one shuffle by ticker feeds the window functions.
After the collapse a ticker has at most one row per date, so a window partition
is bounded by the calendar, not by how many copies a feed delivered.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.moves import abs_pct_move, pct_move
from tickline.operators.selection import months_back, trailing_range
from tickline.schemas import PRICE_COLUMNS, SCREEN_COLUMNS

LIMIT_PCT = 10.0
MIN_GAIN = 0.0
FLOOR = 2000.0


def collapse_bars(bars: DataFrame, keys=("ticker", "time")) -> DataFrame:
    """One row per key with the bar's values and ``conflict``.

    All rows of a key agree exactly when each value column is constant among
    them: all NULL, or all non-NULL with equal min and max (NaN equals NaN).
    Then the min is the value. Otherwise ``conflict`` is true, and so is ``close_conflict`` if
    the closes differ. Only mutable numeric buffers are used, so the aggregation is a hash aggregate with a
    map-side combine.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in PRICE_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_cnt_{c}")]
    grouped = bars.groupBy(*keys).agg(*aggs)
    constant = {
        c: (F.col(f"_cnt_{c}") == 0) | ((F.col(f"_cnt_{c}") == F.col("_n")) & (F.col(f"_min_{c}") == F.col(f"_max_{c}")))
        for c in PRICE_COLUMNS
    }
    return grouped.select(
        *keys,
        *[F.col(f"_min_{c}").alias(c) for c in PRICE_COLUMNS],
        (~reduce(Column.__and__, constant.values())).alias("conflict"),
        (~constant["close"]).alias("close_conflict"),
    )


def _ordered(partition=("ticker",)):
    return Window.partitionBy(*partition).orderBy(F.col("time").asc_nulls_first())


def _whole(partition=("ticker",)):
    return _ordered(partition).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous_close(partition=("ticker",)) -> Column:
    """``lag_close``: the close one bar back in time order; NULL on the first bar."""
    return F.lag("close").over(_ordered(partition))


def first_close(partition=("ticker",)) -> Column:
    """The earliest close, on every row; a NULL first close is kept."""
    return F.first("close", ignorenulls=False).over(_whole(partition))


def last_close(partition=("ticker",)) -> Column:
    """The latest close, on every row; a NULL last close is kept."""
    return F.last("close", ignorenulls=False).over(_whole(partition))


def bar_moves(collapsed: DataFrame, partition=("ticker",)) -> DataFrame:
    """Adds ``lag_close`` and ``diff_close`` to collapsed bars."""
    return collapsed.withColumn("lag_close", previous_close(partition)).withColumn(
        "diff_close", abs_pct_move("close", "lag_close")
    )


def screen_features(collapsed: DataFrame, partition=("ticker",)) -> DataFrame:
    """Every collapsed bar with its ticker's screen inputs on each row.

    Adds lag_close, diff_close, first_close, last_close, trending,
    max_diff_close, min_volume and ticker_conflict.
    """
    whole = _whole(partition)
    moved = bar_moves(collapsed, partition).withColumns(
        {"first_close": first_close(partition), "last_close": last_close(partition)}
    )
    return moved.withColumns(
        {
            "trending": F.col("last_close") - F.col("first_close"),
            "max_diff_close": F.max("diff_close").over(whole),
            "min_volume": F.min("volume").over(whole),
            "ticker_conflict": F.max(F.col("conflict").cast("int")).over(whole) > 0,
        }
    )


def screen_projection(features: DataFrame, extra=()) -> DataFrame:
    """The result columns ``time, ticker, close, min_volume``."""
    return features.select(*extra, *SCREEN_COLUMNS)


def passes(limit_pct=LIMIT_PCT, min_gain=MIN_GAIN, floor=FLOOR) -> Column:
    """The screen's verdict over feature columns, false wherever an input is NULL or the gain is NaN."""
    return F.coalesce(
        (~F.col("ticker_conflict"))
        & (F.col("max_diff_close") < F.lit(float(limit_pct)))
        & (F.col("trending") > F.lit(float(min_gain))) & ~F.isnan("trending")
        & (F.col("min_volume") > F.lit(float(floor))),
        F.lit(False),
    )


def steady_growth_screen(
    bars: DataFrame,
    limit_pct: float = LIMIT_PCT,
    min_gain: float = MIN_GAIN,
    floor: float = FLOOR,
    unique_keys: bool = False,
) -> DataFrame:
    """Every bar of the tickers that are stable, rising and liquid.

    Columns: time, ticker, close, min_volume. One row per distinct bar.
    ``unique_keys=True`` declares that ``bars`` already has one row per
    (ticker, time), as bars built by aggregation do; the collapse step and its
    shuffle are then skipped.
    """
    collapsed = bars.withColumn("conflict", F.lit(False)) if unique_keys else collapse_bars(bars)
    features = screen_features(collapsed)
    return screen_projection(features.where(passes(limit_pct, min_gain, floor)))


def screen_feature_table(bars: DataFrame) -> DataFrame:
    """One row per ticker with the screen's inputs and verdicts.

    ``n_bars`` counts distinct rows. A ticker with conflicting rows for one time
    keeps only ticker, n_bars and conflict; its other columns are NULL.
    """
    collapsed = collapse_bars(bars)
    per_ticker = (
        screen_features(collapsed)
        .groupBy("ticker")
        .agg(
            F.max(F.col("conflict").cast("int")).alias("_conflict"),
            F.first("max_diff_close").alias("max_diff_close"),
            F.first("first_close").alias("first_close"),
            F.first("last_close").alias("last_close"),
            F.first("trending").alias("trending"),
            F.first("min_volume").alias("min_volume"),
        )
    )
    versions = bars.distinct().groupBy("ticker").agg(F.count(F.lit(1)).alias("n_bars"))
    conflict = F.col("_conflict") > 0

    def keep(c):
        return F.when(~conflict, c)

    stable = F.coalesce(F.col("max_diff_close") < F.lit(LIMIT_PCT), F.lit(False))
    rising = F.coalesce((F.col("trending") > F.lit(MIN_GAIN)) & ~F.isnan("trending"), F.lit(False))
    liquid = F.coalesce(F.col("min_volume") > F.lit(FLOOR), F.lit(False))
    return per_ticker.join(versions, "ticker").select(
        "ticker",
        "n_bars",
        conflict.alias("conflict"),
        keep(F.col("max_diff_close")).alias("max_diff_close"),
        keep(F.col("first_close")).alias("first_close"),
        keep(F.col("last_close")).alias("last_close"),
        keep(F.col("trending")).alias("trending"),
        keep(F.col("min_volume")).alias("min_volume"),
        keep(stable).alias("stable"),
        keep(rising).alias("rising"),
        keep(liquid).alias("liquid"),
        keep(stable & rising & liquid).alias("passes"),
    )


def moves_table(bars: DataFrame, dated_only: bool = False) -> DataFrame:
    """Each distinct bar of conflict-free tickers with ``lag_close`` and ``diff_close``.

    ``dated_only`` leaves out bars without a time before the previous close is looked up;
    a ticker with two different ones is in conflict all the same.
    """
    collapsed = collapse_bars(bars).withColumn(
        "ticker_conflict", F.max(F.col("conflict").cast("int")).over(Window.partitionBy("ticker")) > 0
    )
    if dated_only:
        collapsed = collapsed.where(F.col("time").isNotNull())
    return bar_moves(collapsed).where(~F.col("ticker_conflict")).select("ticker", "time", "close", "lag_close", "diff_close")


def quarterly_growth_screen(
    bars: DataFrame, as_of, months: int = 3, limit_pct: float = LIMIT_PCT, floor: float = 1000.0
) -> DataFrame:
    """The quarterly variant of the screen, over the last ``months`` calendar months.

    Bars are cut to ``[as_of - months, as_of]`` first. A ticker passes when the
    exact decimal mean of its signed, rounded moves is above zero, its largest
    absolute move is at most ``limit_pct`` (a NaN move fails), it has at least
    one move, and its smallest volume is at least ``floor``.
    """

    as_of_d = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    start = months_back(as_of_d, months)
    cut = trailing_range(bars.where(F.col("time").isNotNull()), as_of_d, (as_of_d - start).days)
    collapsed = collapse_bars(cut)
    whole = _whole()
    signed = pct_move("close", previous_close())
    finite = ~F.isnan(F.col("move")) & (F.abs(F.col("move")) < F.lit(float("inf")))
    moved = collapsed.withColumn("move", signed).withColumns(
        {
            "_sum": F.sum(F.when(finite, F.col("move").cast("decimal(38,2)"))).over(whole),
            "_n_moves": F.count("move").over(whole),
            "_nan_moves": F.count(F.when(F.isnan("move"), 1)).over(whole),
            "_max_abs": F.max(F.abs("move")).over(whole),
            "min_volume": F.min("volume").over(whole),
            "ticker_conflict": F.max(F.col("conflict").cast("int")).over(whole) > 0,
        }
    )
    ok = (
        ~F.col("ticker_conflict")
        & (F.col("_n_moves") > 0)
        & (F.col("_nan_moves") == 0)
        & (F.col("_sum") > 0)
        & (F.col("_max_abs") <= F.lit(float(limit_pct)))
        & (F.col("min_volume") >= F.lit(float(floor)))
    )
    return screen_projection(moved.where(F.coalesce(ok, F.lit(False))))


def fridays(from_date, to_date) -> list:
    """The Fridays in ``[from_date, to_date]``; a schedule parameter, not data."""

    start = _dt.date.fromisoformat(from_date) if isinstance(from_date, str) else from_date
    end = _dt.date.fromisoformat(to_date) if isinstance(to_date, str) else to_date
    first = start + _dt.timedelta(days=(4 - start.weekday()) % 7)
    out = []
    d = first
    while d <= end:
        out.append(d)
        d += _dt.timedelta(days=7)
    return out
