"""Sinks rerun safely; streams equal their batch results across batches and restarts."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tickline.operators import bars, quotes
from tickline.operators import screen as screen_ops
from tickline.plans import streams
from tickline.schemas import DAILY_BAR_SCHEMA, TRADE_SCHEMA
from tickline.sources import sinks
from tickline.streaming import jobs as sj
from tickline.streaming.io import parquet_stream


def _bars(spark, rows):
    return spark.createDataFrame(rows, DAILY_BAR_SCHEMA)


def test_session_landing_replaces_one_date(spark, scratch):
    path = os.path.join(scratch, "sessions")
    mk = lambda d, h, c: (dt.datetime(2024, 1, d, h), c, c, c, c, 1.0, "AAA", dt.date(2024, 1, d))
    schema = "time timestamp_ntz, open double, high double, low double, close double, volume double, ticker string, session_date date"
    sinks.land_session(spark.createDataFrame([mk(15, 9, 1.0), mk(15, 10, 2.0), mk(16, 9, 3.0)], schema), path)
    sinks.land_session(spark.createDataFrame([mk(15, 9, 4.0)], schema), path)
    got = sorted((r.time, r.close) for r in spark.read.parquet(path).collect())
    assert got == [(dt.datetime(2024, 1, 15, 9), 4.0), (dt.datetime(2024, 1, 16, 9), 3.0)]


def test_snapshot_and_table_overwrite_with_empty(spark, scratch):
    path = os.path.join(scratch, "snap")
    sinks.land_snapshot(_bars(spark, [(dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, "A")]), path)
    sinks.land_snapshot(_bars(spark, []), path)
    assert sinks.read_landing(spark, path, DAILY_BAR_SCHEMA).count() == 0
    name = f"t_{uuid.uuid4().hex[:8]}"
    tpath = os.path.join(scratch, "table")
    sinks.overwrite_table(spark.createDataFrame([(1,)], "a int"), name, path=tpath)
    sinks.overwrite_table(spark.createDataFrame([], "a int"), name, path=tpath)
    assert spark.table(name).count() == 0


def _feed(spark, folder, rows, files):
    """Write trades as several arrival-ordered files, one micro-batch each."""
    ordered = sorted(rows, key=lambda r: r[7])
    size = max(1, -(-len(ordered) // files))
    for i in range(0, len(ordered), size):
        spark.createDataFrame(ordered[i:i + size], TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def trade_rows():
    # a small made-up feed: two tickers, copies, a late older trade, a NULL price
    base = dt.datetime(2024, 1, 15, 9, 0)
    rows = []
    for i in range(40):
        ts = base + dt.timedelta(minutes=7 * i)
        ticker = "AAA" if i % 3 else "BBB"
        rows.append((i, ticker, ts, i, 100.0 + i, 10.0 * (i + 1), "B", ts + dt.timedelta(seconds=2)))
    rows.append(rows[5])
    rows.append(rows[17])
    late = base + dt.timedelta(minutes=30)
    rows.append((100, "AAA", late, 3, 55.0, 7.0, "S", base + dt.timedelta(hours=6)))
    rows.append((101, "AAA", base + dt.timedelta(minutes=31), 4, None, 9.0, None, base + dt.timedelta(minutes=32)))
    return rows


def test_stream_daily_bars_equal_batch_after_restart(spark, scratch):
    rows = trade_rows()
    src = _feed(spark, os.path.join(scratch, "feed"), rows, 5)
    universe = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    log, store, ckpt = (os.path.join(scratch, x) for x in ("log", "store", "ckpt"))
    sj.stream_daily_bars(parquet_stream(spark, src, 2), universe, store, log, ckpt)
    sj.stream_daily_bars(parquet_stream(spark, src, 2), universe, store, log, ckpt)  # restart: nothing new
    got = sorted(map(tuple, sj.stream_bar_table(spark, log).collect()))
    want = sorted(map(tuple, bars.daily_bars(spark.createDataFrame(rows, TRADE_SCHEMA)).collect()))
    assert got == want


def test_stream_daily_bars_sort_trades_once_and_hold_no_table_of_them(spark, scratch, monkeypatch):
    plans, write = {}, DataFrameWriter.parquet

    def noted(self, path, *args, **options):
        plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    feed = _feed(spark, os.path.join(scratch, "feed"), trade_rows(), 1)
    universe = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    store, table, ckpt = (os.path.join(scratch, x) for x in ("store", "table", "ckpt"))
    sj.stream_daily_bars(parquet_stream(spark, feed), universe, store, table, ckpt)
    # copies are dropped and bars begun in one sorted pass; the second sort is of partial bars
    assert "HashAggregate" not in plans[table] and plans[table].count("Sort [ticker") == 2
    assert set(spark.read.parquet(store).columns) == {"batch_id", "month", "day", *bars.BAR_TRADE_COLUMNS}


def test_live_latest_quote_ignores_late_older_trade(spark, scratch):
    rows = trade_rows()
    src = _feed(spark, os.path.join(scratch, "feed"), rows, 4)
    watch = spark.createDataFrame([("AAA",)], "ticker string")
    log, ckpt = os.path.join(scratch, "log"), os.path.join(scratch, "ckpt")
    sj.live_latest_quotes(parquet_stream(spark, src, 1), watch, log, ckpt)
    got = [tuple(r) for r in sj.latest_quote_table(spark, log).collect()]
    t = spark.createDataFrame(rows, TRADE_SCHEMA).where("ticker = 'AAA' AND price IS NOT NULL")
    best = max((r.ts, r.seq, r.price) for r in t.collect())
    assert got == [("AAA", best[0], best[2], best[1])]
    assert spark.read.parquet(log).count() == 1  # the table itself has one row per ticker


def test_ingest_counts_and_live_hourly_bars(spark, scratch):
    rows = trade_rows()
    src = _feed(spark, os.path.join(scratch, "feed"), rows, 3)
    base = os.path.join(scratch, "counts")
    sj.ingest_counts(parquet_stream(spark, src, 1), f"{base}/rows", f"{base}/table", f"{base}/c1")
    counts = sj.ingest_count_table(spark, f"{base}/table").collect()
    assert sum(r.rows for r in counts) == len(rows)
    assert sum(r.new_trades for r in counts) == len(rows) - 2
    assert sum(r.late for r in counts) == 1
    watch = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    out = os.path.join(scratch, "hourly")
    sj.live_hourly_bars(parquet_stream(spark, src, 1), watch, out, os.path.join(scratch, "c3"), progress_path=f"{out}-progress")
    progress = spark.read.parquet(f"{out}-progress").collect()
    assert sum(r.dropped_late for r in progress) == 1 and sum(r.trades for r in progress) == len(rows)
    streamed = {(r.ticker, r.time): (r.open, r.close, r.volume) for r in spark.read.parquet(out).collect()}
    on_time = [r for r in rows if r[0] != 100]  # trade 100 arrives hours behind the watermark and is dropped
    batch = {(r.ticker, r.time): (r.open, r.close, r.volume)
             for r in bars.hourly_bars(spark.createDataFrame(on_time, TRADE_SCHEMA)).collect()}
    assert streamed and all(batch[k] == v for k, v in streamed.items())
    assert (("AAA", dt.datetime(2024, 1, 15, 9)) in streamed) and len(streamed) < len(batch)


def _quote_feed(spark, folder, bodies_and_times, files):
    rows = [(i + 1, t, 1, bytearray(b)) for i, (b, t) in enumerate(bodies_and_times)]
    size = max(1, -(-len(rows) // files))
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], "msg_id long, publish_time timestamp_ntz, attempt int, value binary") \
            .coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_quote_body_dedup_chains_and_topic_load(spark, scratch):
    t0 = dt.datetime(2024, 1, 15, 10, 0)
    a = b'{"ticker": "AAA", "time": "2024-01-15 09:59:00", "price": 1.0}'
    b = b'{"ticker": "BBB", "time": "2024-01-15 09:58:00", "price": 2.0}'
    feed = [(a, t0), (b, t0), (a, t0 + dt.timedelta(minutes=50)), (a, t0 + dt.timedelta(minutes=100)),
            (a, t0 + dt.timedelta(minutes=200)), (b"nan", t0 + dt.timedelta(minutes=201))]
    src = _quote_feed(spark, os.path.join(scratch, "topic"), feed, 3)
    out = os.path.join(scratch, "kept")
    for _ in range(2):  # the second run resumes from the checkpoint and finds nothing new
        sj.dedup_quote_stream(parquet_stream(spark, src, 1), os.path.join(scratch, "arrivals"), out, os.path.join(scratch, "c1"))
        assert sorted(r.msg_id for r in sj.dedup_table(spark, out).collect()) == [1, 2, 5, 6]
    table, quarantine = os.path.join(scratch, "q"), os.path.join(scratch, "bad")
    for _ in range(2):
        sj.load_quote_topic(parquet_stream(spark, src, 1), table, quarantine, os.path.join(scratch, "c2"))
    loaded = sorted((r.ticker, r.msg_id) for r in sj.quote_table(spark, table).collect())
    assert loaded == [("AAA", 1), ("BBB", 2)]
    assert [r.msg_id for r in spark.read.parquet(quarantine).collect()] == [6]


@pytest.fixture(params=["UTC", "Asia/Tokyo", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_body_dedup_across_midnight_and_without_times(spark, scratch, zone):
    t0 = dt.datetime(2024, 1, 15, 23, 40)
    minutes = lambda m: t0 + dt.timedelta(minutes=m)
    feed = [(b"x", t0), (b"y", t0), (b"x", minutes(60)), (b"y", minutes(61)), (b"x", None), (b"x", None)]
    src = _quote_feed(spark, os.path.join(scratch, "topic"), feed, 3)
    out = os.path.join(scratch, "kept")
    sj.dedup_quote_stream(parquet_stream(spark, src, 1), os.path.join(scratch, "arrivals"), out, os.path.join(scratch, "c"))
    assert sorted(r.msg_id for r in sj.dedup_table(spark, out).collect()) == [1, 2, 4, 5, 6]


def test_streaming_job_resumes_in_its_folder(spark, scratch):
    t0 = dt.datetime(2024, 1, 15, 10, 0)
    tables = os.path.join(scratch, "tables")
    topic = os.path.join(tables, "quote_messages.parquet")
    _quote_feed(spark, topic, [(b"x", t0), (b"y", t0)], 1)
    assert sorted(r.msg_id for r in streams.quote_stream_dedup(spark, tables).collect()) == [1, 2]
    later = [(9, t0 + dt.timedelta(minutes=30), 1, bytearray(b"x")), (10, t0 + dt.timedelta(minutes=30), 1, bytearray(b"z"))]
    spark.createDataFrame(later, "msg_id long, publish_time timestamp_ntz, attempt int, value binary").coalesce(1).write.mode("append").parquet(topic)
    assert sorted(r.msg_id for r in streams.quote_stream_dedup(spark, tables).collect()) == [1, 2, 10]


def test_continuous_screen_matches_batch(spark, scratch):
    rows = [(dt.date(2024, 1, 2) + dt.timedelta(days=i), None, None, None, 100.0 + i * (1 if t == "UP" else -1), 3000.0, t)
            for i in range(6) for t in ("UP", "DN")]
    folder = os.path.join(scratch, "bars")
    for i in range(0, len(rows), 4):
        _bars(spark, rows[i:i + 4]).coalesce(1).write.mode("append").parquet(folder)
    state = os.path.join(scratch, "state")
    sj.continuous_screen(parquet_stream(spark, folder, 1), state, os.path.join(scratch, "c"))
    got = sorted(map(tuple, sj.continuous_screen_table(spark, state).collect()))
    want = sorted(map(tuple, screen_ops.steady_growth_screen(_bars(spark, rows)).collect()))
    assert got == want and len(got) == 6


def test_live_poll_messages(spark, scratch):
    rows = trade_rows()
    nxt = dt.datetime(2024, 1, 16, 10, 0)
    rows.append((500, "AAA", nxt, 500, 1.0, 1.0, None, nxt))  # a next-day trade closes the first day
    src = _feed(spark, os.path.join(scratch, "feed"), rows, 2)
    watch = spark.createDataFrame([("AAA",)], "ticker string")
    topic = os.path.join(scratch, "topic")
    sj.live_poll_messages(parquet_stream(spark, src, 1), watch, topic, os.path.join(scratch, "c"))
    got = {r.poll_time.hour: r.price for r in sj.poll_topic(spark, topic).collect() if r.poll_time.day == 15}
    t = spark.createDataFrame(rows, TRADE_SCHEMA).where("ticker = 'AAA'")
    want = {r.poll_time.hour: r.price for r in quotes.scheduled_snapshots(t).collect() if r.poll_time.day == 15}
    assert got == want and F is not None


def test_polls_of_the_newest_day_and_of_late_trades(spark, scratch, zone):
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    trade = lambda i, ts, price, received=None: (i, "AAA", ts, i, price, 1.0, None, received or ts)
    src, topic, watch = os.path.join(scratch, "feed"), os.path.join(scratch, "topic"), spark.createDataFrame([("AAA",)], "ticker string")

    def polls(*rows):
        spark.createDataFrame(list(rows), TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        sj.live_poll_messages(parquet_stream(spark, src, 1), watch, topic, os.path.join(scratch, "c"))
        return {(r.poll_time.day, r.poll_time.hour): r.price for r in sj.poll_topic(spark, topic).collect()}

    first = polls(trade(1, at(15, 9), 1.0), trade(2, at(15, 11, 5), 2.0))
    assert first == {(15, 10): 1.0, (15, 11): 1.0}
    second = polls(trade(3, at(16, 10, 1), 3.0), trade(4, at(16, 9), 4.0))
    assert second == first | {(15, 14): 2.0, (15, 15): 2.0, (16, 10): 4.0}
    late = polls(trade(5, at(15, 10, 30), 5.0, at(17, 9)))
    assert late == second | {(15, 11): 5.0, (16, 11): 3.0, (16, 14): 3.0, (16, 15): 3.0}


def test_bar_files_load_on_arrival_exactly_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # two landed hourly bar files made up for the test
    with open(os.path.join(landing, "a.csv"), "w") as f:
        f.write("Time,O,H,L,C,V,T\n2024-01-15 09:00:00,1,2,0.5,1.5,100,AAA\n2024-01-15 10:00:00,1,2,0.5,oops,100,AAA\n")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    sj.load_bars_on_arrival(spark, landing, table, ckpt)
    with open(os.path.join(landing, "b.csv"), "w") as f:
        f.write("time,open,high,low,close,volume,ticker\n2024-01-16 09:00:00,3,3,3,3,5,BBB\n")
    sj.load_bars_on_arrival(spark, landing, table, ckpt)
    sj.load_bars_on_arrival(spark, landing, table, ckpt)
    got = sorted((r.ticker, r.time, r.close) for r in spark.read.parquet(table).collect())
    assert got == [("AAA", dt.datetime(2024, 1, 15, 9), 1.5), ("AAA", dt.datetime(2024, 1, 15, 10), None),
                   ("BBB", dt.datetime(2024, 1, 16, 9), 3.0)]


def test_bad_lines_of_arriving_files_are_set_aside_with_file_and_reason(spark, scratch):
    landing = f"{scratch}/landed files"
    os.makedirs(landing)
    table, rejects = f"{scratch}/table", f"{scratch}/rejects"
    # landed files made up for the test: one good line each; a broken number, a short and a long line, no ticker, no time
    texts = {"a.csv": "2024-01-15 09:00:00,1,2,0.5,1.5,,AAA\n2024-01-15 10:00:00,1,2,0.5,oops,100,AAA\n2024-01-15 11:00:00,1\n",
             "b.csv": "2024-01-16 09:00:00,3,3,3,3,5,BBB\n2024-01-16 10:00:00,3,3,3,3,5,BBB,more\n2024-01-16 11:00:00,3,3,3,3,5,\n,3,3,3,3,5,CCC\n"}
    for name, text in texts.items():
        with open(f"{landing}/{name}", "w") as f:
            f.write("time,open,high,low,close,volume,ticker\n" + text)
        sj.load_bars_on_arrival(spark, landing, table, f"{scratch}/ckpt", rejects_path=rejects)
    sj.load_bars_on_arrival(spark, landing, table, f"{scratch}/ckpt", rejects_path=rejects)
    good = {(os.path.basename(r.file_path), r.ticker, r.time.hour, r.volume) for r in spark.read.parquet(table).collect()}
    assert good == {("a.csv", "AAA", 9, None), ("b.csv", "BBB", 9, 5.0)}
    bad = sorted((r.file_path.rpartition("/")[2], r.reason, r.line or "") for r in spark.read.parquet(rejects).collect())
    assert bad == [
        ("a.csv", "corrupt", "2024-01-15 10:00:00,1,2,0.5,oops,100,AAA"), ("a.csv", "corrupt", "2024-01-15 11:00:00,1"),
        ("b.csv", "corrupt", "2024-01-16 10:00:00,3,3,3,3,5,BBB,more"), ("b.csv", "no_ticker", ""), ("b.csv", "no_time", ""),
    ]


def test_trades_in_files_out_of_order_all_count(spark, scratch):
    days = (20, 21, 15, 20)
    rows = [(i, "AAA", dt.datetime(2024, 1, d, 10), i, 10.0 + i, 1.0, None, dt.datetime(2024, 1, d, 10, 30)) for i, d in enumerate(days)]
    universe = spark.createDataFrame([("AAA",)], "ticker string")
    feed, store, table, ckpt = (os.path.join(scratch, x) for x in ("feed", "store", "table", "ckpt"))
    for k, row in enumerate(rows):  # one file at a time, each after a restart
        spark.createDataFrame([row, rows[0]], TRADE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        sj.stream_daily_bars(parquet_stream(spark, feed, 1), universe, store, table, ckpt)
        sj.ingest_counts(parquet_stream(spark, feed, 1), f"{store}-n", f"{table}-n", f"{ckpt}-n")
        got = sorted(map(tuple, sj.stream_bar_table(spark, table).collect()))
        assert got == sorted(map(tuple, bars.daily_bars(spark.createDataFrame(rows[: k + 1], TRADE_SCHEMA)).collect()))
    counts = {r.arrival_hour.day: (r.rows, r.new_trades, r.late) for r in sj.ingest_count_table(spark, f"{table}-n").collect()}
    assert counts == {15: (1, 1, 1), 20: (6, 2, 2), 21: (1, 1, 1)}


def test_a_session_landed_again_without_bars_is_empty(spark, scratch):
    from tickline.sources.sinks import land_session

    rows = spark.createDataFrame([(1, dt.date(2024, 1, 2)), (2, dt.date(2024, 1, 3))], "n long, session_date date")
    land_session(rows, f"{scratch}/s")
    land_session(rows.where("n = 9"), f"{scratch}/s", dates=[dt.date(2024, 1, 2)])
    assert [r.n for r in spark.read.schema(rows.schema).parquet(f"{scratch}/s").collect()] == [2]


def test_backfill_lands_weekdays_only_and_runs_again_in_place(spark, data_root):
    from tickline.plans.jobs import session_backfill_job

    tables = os.path.join(data_root, "sf0.001")
    place = tempfile.mkdtemp(prefix="tickline-backfill-")
    assert session_backfill_job(spark, tables, "2023-01-07", "2023-01-07", location=place).count() == 0
    once = session_backfill_job(spark, tables, "2023-01-09", "2023-01-10", location=place).count()
    assert once and session_backfill_job(spark, tables, "2023-01-10", "2023-01-10", location=place).count() == once
