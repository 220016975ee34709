"""Landings that are brought up to date in place."""

import datetime as dt
import glob
import os

from tickline.plans import jobs, screens, upkeep
from tickline.schemas import DAILY_BAR_SCHEMA
from tickline.operators import screen
from tickline.sources import sinks


def landed_lines(spark, days):
    """Made-up landed hourly files, one per day, each with a header, a bad line and a line sent twice."""
    rows = []
    for i, day in enumerate(days):
        name = f"daily/daily_{day}/extract-00000.csv"
        texts = ["time,open,high,low,close,volume,ticker", f"{day} 10:00:00,2,3,1,{i + 2},10,AAA\r", f"{day} 09:00:00,,9,,,5,AAA", f"{day} 10:00:00,1,3,1,oops,10,AAA",
                 f"{day} 11:00:00,7,7,7,7,1,AAA", f"{day} 11:00:00,4,4,0.5,,1,AAA"]
        rows += [(100 * i + n, name, n, text) for n, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def stored(spark, path, first, last):
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    rows = [(d, 1.0, 1.0, 1.0, 1.0, 1.0, "OLD") for d in days]
    frame = spark.createDataFrame(rows, DAILY_BAR_SCHEMA).selectExpr("*", "trunc(time, 'month') AS month")
    frame.repartition(1).write.partitionBy("month").parquet(path)


def content(spark, path):
    return sorted(map(tuple, sinks.read_landing(spark, path, sinks.SNAPSHOT_SCHEMA).drop("month").collect()))


def test_two_steps_forward_equal_one_and_other_months_stay_untouched(spark, scratch):
    day = dt.date.fromisoformat
    lines = landed_lines(spark, ["2024-01-31", "2024-02-01", "2024-02-29", "2024-03-01", "2024-03-04"])
    one, two = f"{scratch}/one", f"{scratch}/two"
    for path in (one, two):
        stored(spark, path, day("2023-10-20"), day("2024-01-31"))
    files = lambda month: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{one}/month={month}/*.parquet")}
    before = files("2023-12-01")
    upkeep.roll_history_forward(one, lines, "2024-01-31", "2024-03-01", days=120)
    upkeep.roll_history_forward(two, lines, "2024-01-31", "2024-02-10", days=120)
    upkeep.roll_history_forward(two, lines, "2024-02-10", "2024-03-01", days=120)
    got = content(spark, one)
    assert got == content(spark, two)
    assert files("2023-12-01") == before
    assert min(r[0] for r in got) == day("2023-11-02")  # older bars are gone, also the whole of October
    assert [r for r in got if r[6] == "AAA"] == [
        (day("2024-02-01"), 2.0, 9.0, 0.5, 3.0, 16.0, "AAA"), (day("2024-02-29"), 2.0, 9.0, 0.5, 4.0, 16.0, "AAA"), (day("2024-03-01"), 2.0, 9.0, 0.5, 5.0, 16.0, "AAA"),
    ]
    upkeep.roll_history_forward(one, lines, "2024-01-31", "2024-03-01", days=120)
    assert content(spark, one) == got


def test_screen_over_a_bucketed_snapshot_needs_no_shuffle(spark, sf001, scratch):
    bars = spark.read.parquet(f"{sf001}/daily_bars.parquet")
    sinks.land_bucketed_snapshot(bars, "bucketed_history", f"{scratch}/history", buckets=4)
    passing = screen.steady_growth_screen(spark.table("bucketed_history"))
    assert "Exchange" not in passing._jdf.queryExecution().executedPlan().toString()
    assert passing.count() == screens.steady_growth_screen(spark, sf001).count() > 0


def test_weekly_job_replaces_one_table(spark, sf001, scratch):
    whole = jobs.weekly_growth_screen_job(spark, sf001, location=scratch).count()
    tables = {t.name for t in spark.catalog.listTables()}
    assert whole and jobs.weekly_growth_screen_job(spark, sf001, days=0, location=scratch).count() == 0
    assert {t.name for t in spark.catalog.listTables()} == tables


def test_landing_counts_bars_while_it_writes_them(spark, scratch):
    day = lambda n: dt.date(2024, 1, n)
    runs = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            runs.add(len(batch))
            yield batch

    rows = spark.createDataFrame([(1, day(2)), (2, day(2)), (3, day(3))], "n long, session_date date")
    counted = sinks.land_session(rows.mapInPandas(seen, rows.schema), f"{scratch}/bars", dates=[day(2), day(3), day(4)])
    assert counted == {day(2): 2, day(3): 1, day(4): 0}
    assert runs.value == 3  # the bars were computed once


def test_a_repeated_poll_publishes_nothing_new(spark, sf001, scratch):
    polled = jobs.watchlist_quote_poll_job(spark, sf001, path=f"{scratch}/topic").count()
    jobs.watchlist_quote_poll_job(spark, sf001, path=f"{scratch}/topic")
    assert spark.read.parquet(f"{scratch}/topic").count() == polled > 0


def test_audit_of_real_files(spark, scratch):
    # made-up landings: the first whole but for CCC, the second without a header, with a stale, a broken and a blank line
    texts = {"2024-01-15": "time,open,high,low,close,volume,ticker\r\n2024-01-15 09:00:00,1,1,1,1,5,AAA\r\n2024-01-15 09:00:00,1,1,1,,5,BBB\r\n",
             "2024-01-16": "2024-01-16 09:00:00,1,1,1,1,5,AAA\n2024-01-15 09:00:00,1,1,1,1,5,BBB\n2024-01-16 09:00:00,oops,1,1,1,5,CCC\n \n2024-01-16 09:00:00,1,1,1,1,5,NEW\n"}
    for day, text in texts.items():
        os.makedirs(f"{scratch}/daily/daily_{day}")
        with open(f"{scratch}/daily/daily_{day}/extract.csv", "w", newline="") as f:
            f.write(text)
    with open(f"{scratch}/universe.txt", "w") as f:
        f.write("AAA BBB\n\tCCC \n")
    audit = upkeep.landed_session_audit_job(spark, "", f"{scratch}/daily/*/*.csv", f"{scratch}/universe.txt", f"{scratch}/audit")
    assert sorted(tuple(r)[1:] for r in audit.collect()) == [(1, 0, 2, 0, 0, 1, 0), (1, 1, 3, 1, 1, 2, 1)]
    listed = {(r.session_date.day, r.ticker) for r in spark.read.parquet(f"{scratch}/audit/missing_symbols").collect()}
    assert listed == {(15, "CCC"), (16, "BBB"), (16, "CCC")}
