"""Tickers whose daily moves follow each other.

Every ticker's moves become one row of arrays. Watched tickers are compared with all others in blocks of bounded size:
a task gets one block of each and finds all their correlations by a few matrix products. Only each block's best peers are shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.moves import pct_change
from tickline.operators.repair import is_sound_price
from tickline.operators.screen import collapse_bars, previous_close

#: Tickers in a block; with ten years of moves, a block's matrices take about 40 MB.
BLOCK = 500
#: Correlations this close to a block's last place are computed again, pair by pair, before they are ranked.
_NEAR = 1e-6


def move_series(bars: DataFrame) -> DataFrame:
    """ticker, ``days`` (days since 1970) and ``moves`` in percent, in order of time.

    A bar counts if all rows of its date have one finite close above 0; a move is from one such bar to the next.
    """
    usable = collapse_bars(bars.where(F.col("time").isNotNull())).where(~F.col("close_conflict") & is_sound_price("close"))
    moved = usable.withColumn("move", pct_change("close", previous_close())).where(F.col("move").isNotNull())
    series = moved.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("time").alias("day"), "move"))).alias("s"))
    return series.select("ticker", F.col("s.day").alias("days"), F.col("s.move").alias("moves"))


def _matrix(series: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """One row per ticker and one column per day of ``calendar``; NaN where the ticker has no move."""
    out = np.full((len(series), len(calendar)), np.nan)
    for row, (days, moves) in enumerate(zip(series["days"], series["moves"])):
        out[row, np.searchsorted(calendar, days)] = moves
    return out


def _correlation(a: np.ndarray, b: np.ndarray) -> float:
    """Pearson correlation over the days that both have; NaN if either is constant over them."""
    both = ~(np.isnan(a) | np.isnan(b))
    a, b = a[both], b[both]
    if a.min() == a.max() or b.min() == b.max():
        return np.nan
    a, b = a - a.mean(), b - b.mean()
    return float(np.clip((a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum()), -1, 1))


def best_in_block(watched: pd.DataFrame, others: pd.DataFrame, n: int, min_days: int) -> pd.DataFrame:
    """Each watched ticker's ``n`` closest among ``others``: ticker, peer, correlation, days; ties go by the peer's name."""
    found = []
    if len(watched) and len(others):
        calendar = np.unique(np.concatenate([*watched["days"], *others["days"]]))
        a, b = _matrix(watched, calendar), _matrix(others, calendar)
        has_a, has_b = (~np.isnan(a)).astype(float), (~np.isnan(b)).astype(float)
        # moves are taken from their ticker's mean first, so that the sums lose no digits
        x, y = (np.nan_to_num(m - np.nanmean(m, 1, keepdims=True)) for m in (a, b))
        days = has_a @ has_b.T
        with np.errstate(divide="ignore", invalid="ignore"):
            sx, sy = x @ has_b.T, has_a @ y.T
            spread = ((x * x) @ has_b.T - sx * sx / days) * (has_a @ (y * y).T - sy * sy / days)
            rough = (x @ y.T - sx * sy / days) / np.sqrt(spread)
        # a constant series has no spread but for rounding: such pairs are always looked at one by one
        unsure = ~(spread > 1e-9 * ((x * x) @ has_b.T) * (has_a @ (y * y).T))
        names = others["ticker"].to_numpy()
        for row, ticker in enumerate(watched["ticker"]):
            counts = (days[row] >= min_days) & (names != ticker)
            sure = np.sort(rough[row][counts & ~unsure[row]])[::-1]
            least = sure[n - 1] - _NEAR if len(sure) >= n else -np.inf
            near = np.flatnonzero(counts & (unsure[row] | (rough[row] >= least)))
            pairs = [(ticker, names[i], _correlation(a[row], b[i]), int(days[row, i])) for i in near]
            found += sorted((p for p in pairs if p[2] == p[2]), key=lambda p: (-p[2], p[1]))[:n]
    return pd.DataFrame(found, columns=["ticker", "peer", "correlation", "days"])


def closest_peers(bars: DataFrame, watchlist: DataFrame, universe: DataFrame, n: int = 10, min_days: int = 60) -> DataFrame:
    """ticker, rank, peer, correlation and days of each watched ticker's ``n`` universe tickers with the most similar moves.

    Pairs with fewer than ``min_days`` common days, or where either's moves are constant over them, don't count.
    """
    lists = watchlist.select("ticker", F.lit(True).alias("watched")).unionByName(universe.select("ticker", F.lit(False).alias("watched")))
    listed = lists.groupBy("ticker").agg(F.bool_or("watched").alias("watched"), F.bool_or(~F.col("watched")).alias("peer"))
    sizes = listed.agg(F.count_if("watched"), F.count_if("peer")).first()
    across, down = (max(1, -(-size // BLOCK)) for size in sizes)
    series = move_series(bars.join(listed, "ticker", "left_semi")).join(listed, "ticker")
    own = lambda blocks: F.array(F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
    every = lambda blocks: F.sequence(F.lit(0), F.lit(blocks - 1))

    def placed(kind: str, a, b) -> DataFrame:
        rows = series.where(kind).select("ticker", "days", "moves", F.explode(a).alias("a"), b.alias("b")).withColumn("b", F.explode("b"))
        return rows.toDF(*rows.columns)  # both sides of the comparison come from one table, and need columns of their own

    def compare(watched: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return best_in_block(watched, others, n, min_days)

    watched, others = placed("watched", own(across), every(down)), placed("peer", every(across), own(down))
    best = watched.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInPandas(compare, "ticker string, peer string, correlation double, days long")
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return best.withColumn("rank", rank).where(F.col("rank") <= n).select("ticker", "rank", "peer", "correlation", "days")
