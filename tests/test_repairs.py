"""Stored bars mended from trades, alerts while a session runs, and tickers that move together; all rows are made up."""

import datetime as dt
import glob
import os
import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tickline.operators import peers, repair
from tickline.plans import repairs, streams
from tickline.schemas import DAILY_BAR_SCHEMA, TRADE_SCHEMA

NAN = float("nan")
DAY = dt.date(2024, 1, 15)  # a Monday


def at(hour, minute=0, day=DAY):
    return dt.datetime.combine(day, dt.time(hour, minute))


def save(spark, folder, trades=(), bars=(), universe="AAA BBB CCC", watchlist="AAA"):
    """Tables as the jobs read them. Trades: (id, ticker, ts, price, volume, received_at)."""
    rows = [(i, ticker, ts, i, price, volume, "B", got) for i, ticker, ts, price, volume, got in trades]
    symbols = [(1, "universe", universe), (2, "watchlist", watchlist)]
    frames = {
        "trades": spark.createDataFrame(rows, TRADE_SCHEMA), "daily_bars": spark.createDataFrame(list(bars), DAILY_BAR_SCHEMA),
        "symbol_files": spark.createDataFrame(symbols, "line_id long, list_name string, line string"),
    }
    for name, frame in frames.items():
        frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def bar(day, ticker, close, volume=100.0):
    return day, close, close, close, close, volume, ticker


def test_gaps_are_filled_and_what_nobody_has_is_listed(spark, scratch):
    tuesday, wednesday = DAY + dt.timedelta(1), DAY + dt.timedelta(2)
    bars = [bar(DAY, "AAA", 5.0), bar(DAY, "AAA", 5.0), bar(tuesday, "AAA", NAN), bar(DAY, "BBB", 1.0), bar(DAY, "BBB", 2.0), bar(tuesday, "BBB", 3.0, None), bar(wednesday, "ZZZ", 1.0)]
    trades = [
        (1, "AAA", at(9), 99.0, 1.0, at(9)), (2, "AAA", at(9, day=tuesday), 7.0, 1.0, at(9)), (2, "AAA", at(9, day=tuesday), 7.0, 1.0, at(9)),
        (3, "AAA", at(10, day=tuesday), 8.0, None, at(9)), (4, "AAA", at(11, day=tuesday), NAN, 10.0, at(9)),
        (5, "BBB", at(9), None, 4.0, at(9)), (6, "BBB", at(9, day=tuesday), 6.0, None, at(9)), (7, "CCC", at(9, day=wednesday), 1.0, 1.0, at(9)),
    ]
    rows = repairs.history_gap_fill_job(spark, save(spark, f"{scratch}/in", trades, bars), location=f"{scratch}/out").collect()
    assert sorted((tuple(r) for r in rows), key=str) == sorted([
        (DAY, 5.0, 5.0, 5.0, 5.0, 100.0, "AAA", "vendor"), (tuesday, 7.0, 8.0, 7.0, 8.0, 11.0, "AAA", "trades"), (tuesday, 6.0, 6.0, 6.0, 6.0, None, "BBB", "trades"),
    ], key=str)
    unfilled = {(r.ticker, r.time) for r in spark.read.parquet(f"{scratch}/out/unfilled").collect()}
    assert unfilled == {("BBB", DAY), ("CCC", DAY), ("CCC", tuesday)}


def test_only_sessions_with_late_trades_are_landed_again(spark, scratch):
    tuesday, saturday = DAY + dt.timedelta(1), DAY + dt.timedelta(5)
    trades = [
        (1, "AAA", at(9), 1.0, 1.0, at(9)), (2, "AAA", at(9, 30), 3.0, 1.0, at(16)), (3, "BBB", at(10), 4.0, 1.0, at(10)),
        (4, "AAA", at(9, day=tuesday), 5.0, 1.0, at(9, day=tuesday)), (5, "AAA", at(9, day=saturday), 5.0, 1.0, at(20, day=saturday)),
    ]
    landing = f"{scratch}/out"
    files = lambda day: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{landing}/bars/session_date={day}/*.parquet")}
    content = lambda: sorted(tuple(r) for r in spark.read.parquet(f"{landing}/bars").select("session_date", "ticker", "time", "open", "high", "close", "volume").collect())
    assert repairs.late_trade_repair_job(spark, save(spark, f"{scratch}/first", trades), landing).count() == 0
    assert content() == [(DAY, "AAA", at(9), 1.0, 3.0, 3.0, 2.0), (DAY, "BBB", at(10), 4.0, 4.0, 4.0, 1.0), (tuesday, "AAA", at(9, day=tuesday), 5.0, 5.0, 5.0, 1.0)]

    quiet = files(tuesday)
    late = [(6, "AAA", at(9, 45), 2.0, 5.0, at(16, 1)), (6, "AAA", at(9, 45), 2.0, 5.0, at(16, 1)), (7, "CCC", at(18), None, 5.0, at(18))]
    later = save(spark, f"{scratch}/later", trades + late)
    rows = repairs.late_trade_repair_job(spark, later, landing).collect()
    assert sorted((r.ticker, r.time, r.open, r.high, r.close, r.volume, r.late_trades) for r in rows) == [("AAA", at(9), 1.0, 3.0, 2.0, 7.0, 1), ("CCC", at(18), None, None, None, 5.0, 1)]
    assert (DAY, "AAA", at(9), 1.0, 3.0, 2.0, 7.0) in content() and (DAY, "BBB", at(10), 4.0, 4.0, 4.0, 1.0) in content() and len(content()) == 4
    assert files(tuesday) == quiet
    mended = files(DAY)
    assert repairs.late_trade_repair_job(spark, later, landing).count() == 2 and files(DAY) == mended


def test_late_trades_take_one_shuffle_and_count_by_their_first_delivery(spark):
    deliveries = [(1, 9, 17), (1, 9, 9), (2, 9, 18), (2, 9, 17), (3, 9, 16), (4, 10, 10)]
    rows = [(i, "AAA", at(hour), i, float(i), 1.0, "B", at(got)) for i, hour, got in deliveries]
    rows.append((5, None, at(9), 5, None, None, None, at(17)))
    bars = repair.bars_with_late_trades(spark.createDataFrame(rows, TRADE_SCHEMA))
    plan = bars._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "HashAggregate" not in plan
    got = {(r.ticker, r.time.hour): (r.open, r.close, r.volume, r.session_date, r.late_trades) for r in bars.collect()}
    assert got == {("AAA", 9): (1.0, 3.0, 3.0, DAY, 1), ("AAA", 10): (4.0, 4.0, 1.0, DAY, 0), (None, 9): (None, None, None, DAY, 1)}


def test_a_limit_alert_is_published_once_over_batches_and_restarts(spark, scratch):
    friday, tuesday = DAY - dt.timedelta(3), DAY + dt.timedelta(1)
    bars = [bar(friday - dt.timedelta(1), "AAA", 50.0), bar(friday, "AAA", 10.0), bar(DAY, "AAA", 12.0), bar(friday, "BBB", 10.0), bar(friday, "BBB", 11.0)]
    folder = save(spark, scratch, [
        (1, "AAA", at(9), 10.9, 1.0, at(9)), (2, "AAA", at(10), NAN, 1.0, at(10)), (3, "AAA", at(11), 99.0, 1.0, at(9, day=tuesday)),
        (4, "BBB", at(9), 99.0, 1.0, at(9)), (5, "AAA", at(9, 30), 8.9996, 1.0, at(12)), (6, "AAA", at(12), 20.0, 1.0, at(12)),
    ], bars)
    alert = ("AAA", DAY, at(9, 30), 8.9996, 10.0, -10.0)
    assert [tuple(r) for r in streams.live_limit_alert_job(spark, folder).collect()] == [alert]
    more = [(7, "AAA", at(13), 30.0, 1.0, at(13), ), (8, "AAA", at(9, day=tuesday), 13.2, 1.0, at(9, day=tuesday))]
    rows = [(i, t, ts, i, price, volume, "B", got) for i, t, ts, price, volume, got in more]
    spark.createDataFrame(rows, TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/trades.parquet")
    got = sorted(tuple(r) for r in streams.live_limit_alert_job(spark, folder).collect())
    assert got == [alert, ("AAA", tuesday, at(9, day=tuesday), 13.2, 12.0, 10.0)]


def test_alerts_neither_sort_trades_for_the_join_nor_pass_through_one_task(spark, scratch, monkeypatch):
    plans, write = [], DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        if "/alerts/batch_id=" in path:
            plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    bars = [bar(DAY - dt.timedelta(3), t, 10.0) for t in ("AAA", "BBB")]
    folder = save(spark, scratch, [(1, "AAA", at(9), 12.0, 1.0, at(9)), (2, "BBB", at(9), 8.0, 1.0, at(9))], bars)
    assert sorted(r.move_pct for r in streams.live_limit_alert_job(spark, folder).collect()) == [-20.0, 20.0]
    assert len(plans) == 1 and re.search(r"ShuffledHashJoin \[ticker.* Inner", plans[0]) and "Coalesce 1" not in plans[0]


@pytest.mark.parametrize("block", [500, 3])
def test_peers_equal_a_pairwise_version_whatever_the_blocks(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK", block)
    rng = np.random.default_rng(3)
    names, days, common = [f"T{i:02}" for i in range(16)], 90, rng.normal(0, 1, 90)
    closes = {t: 100 * np.cumprod(1 + (common * rng.random() + rng.normal(0, 1, days)) / 100) for t in names}
    closes["T05"] = closes["T04"] * 1.0  # the same moves: a tie
    closes["T06"] = np.full(days, 7.0)  # never moves
    closes["T07"] = closes["T07"][:40]  # too short
    bars = [bar(DAY + dt.timedelta(i), t, float(c)) for t in names for i, c in enumerate(closes[t]) if (i * 7 + int(t[1:])) % 11 or t in ("T04", "T05")]
    got = repairs.watchlist_peer_report_job(spark, save(spark, scratch, bars=bars + bars[:50], universe=" ".join(names[1:]), watchlist="T00 T04 T06 none")).collect()

    moves = {}
    for t in names:
        own = [(b[0], b[4]) for b in bars if b[6] == t]
        moves[t] = {d: (c - before) * 100 / before for (_, before), (d, c) in zip(own, own[1:])}
    for ticker in ("T00", "T04"):
        pairs = []
        for peer in names[1:]:
            both = sorted(moves[ticker].keys() & moves[peer].keys())
            if peer not in (ticker, "T06") and len(both) >= 60:
                pairs.append((-round(float(np.corrcoef([moves[ticker][d] for d in both], [moves[peer][d] for d in both])[0, 1]), 9), peer, len(both)))
        mine = sorted((r.rank, r.peer, r.days, r.correlation) for r in got if r.ticker == ticker)
        assert [(p, n) for _, p, n, _ in mine] == [(p, n) for _, p, n in sorted(pairs)[:10]] and [m[0] for m in mine] == list(range(1, 11))
        assert [m[3] for m in mine] == pytest.approx([-c for c, *_ in sorted(pairs)[:10]])
    assert {r.ticker for r in got} == {"T00", "T04"}
