"""Screens from weekly summaries against the screen over the bars themselves."""

import datetime as dt

import numpy as np
import pytest

from tickline.operators import screen
from tickline.operators.segments import merged_segments, weekly_segments, windows_as_of
from tickline.schemas import DAILY_BAR_SCHEMA
from tickline.streaming.jobs import continuous_screen, continuous_screen_table


def made_up_bars(seed):
    """Quiet and wild tickers with holes, repeats, corrections, and NULL, NaN or zero values."""
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(60):
        close = 100.0
        for day in range(0, 120):
            if rng.random() < (0.3 if t % 3 else 0.8):
                continue
            close *= 1 + rng.normal(0.004, 0.01 if t % 4 else 0.05)
            value, volume, time = round(close, 2), float(rng.integers(2_001, 9_000)), dt.date(2023, 9, 1) + dt.timedelta(days=day)
            odd = rng.random()
            if odd < 0.002 * (t % 7):
                value = [None, float("nan"), 0.0][rng.integers(3)]
            elif odd > 0.997:
                volume = [None, 0.0, float("nan")][rng.integers(3)]
            elif 0.5 < odd < 0.5005:
                time = None
            rows.append((time, value, value, value, value, volume, f"T{t}"))
            if rng.random() < 0.03:
                rows.append(rows[-1])
            if rng.random() < 0.0015:
                rows.append((*rows[-1][:4], 1.5, *rows[-1][5:]))
    return rows


def passing(frame):
    return {(r.ticker, r.min_volume) for r in frame.select("ticker", "min_volume").distinct().collect()}


@pytest.mark.parametrize("days", [3, 7, 13, 24, 45])
def test_windows_equal_the_screen_over_their_bars(spark, days):
    bars = spark.createDataFrame(made_up_bars(days), DAILY_BAR_SCHEMA).cache()
    as_ofs = screen.fridays("2023-09-08", "2023-12-22")
    got = windows_as_of(screen.collapse_bars(bars), as_ofs, days).where(screen.passes()).collect()
    for as_of in as_ofs[:: 1 if days == 24 else 5]:
        own = bars.where(f"time BETWEEN DATE '{as_of}' - {days} AND DATE '{as_of}'")
        assert {(r.ticker, r.min_volume) for r in got if r.as_of == as_of} == passing(screen.steady_growth_screen(own))
    assert got


def test_merged_weeks_equal_the_whole_history(spark):
    bars = spark.createDataFrame(made_up_bars(1), DAILY_BAR_SCHEMA)
    collapsed = screen.collapse_bars(bars)
    merged = {r.ticker: r for r in merged_segments(weekly_segments(collapsed)).collect()}
    whole = {r.ticker: r for r in screen.screen_features(collapsed).collect()}
    for ticker, row in whole.items():
        for column in ("first_close", "last_close", "trending", "max_diff_close", "min_volume", "ticker_conflict"):
            assert str(merged[ticker][column]) == str(row[column]), (ticker, column)


def test_later_closes_in_doubt_are_missing(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    rows = [(d, *[100.0 + i] * 4, 5000.0, "A") for i, d in enumerate(days)] + [(days[9], 1.0, 1.0, 1.0, 99.0, 5000.0, "A")]
    collapsed = screen.collapse_bars(spark.createDataFrame(rows, DAILY_BAR_SCHEMA))
    friday = [dt.date(2024, 1, 5)]
    found = {h: windows_as_of(collapsed, friday, 30, h).first() for h in (4, 5, 7, 8)}
    assert {h: (r.base, r.future) for h, r in found.items()} == {4: (104.0, 108.0), 5: (104.0, None), 7: (104.0, 111.0), 8: (104.0, None)}


def test_a_stream_of_shuffled_bars_ends_at_the_batch_screen(spark, scratch):
    rows = made_up_bars(5)
    np.random.default_rng(0).shuffle(rows)
    for part in range(4):  # late, repeated and corrected bars come in any batch, the last after a restart
        spark.createDataFrame(rows[part::4], DAILY_BAR_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{part}")
        stream = spark.readStream.schema(DAILY_BAR_SCHEMA).option("recursiveFileLookup", True).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        if part != 1:
            continuous_screen(stream, f"{scratch}/state", f"{scratch}/checkpoint")
    want = screen.steady_growth_screen(spark.createDataFrame(rows, DAILY_BAR_SCHEMA))
    show = lambda frame: sorted(map(str, frame.collect()))
    assert show(continuous_screen_table(spark, f"{scratch}/state")) == show(want) and want.count()
