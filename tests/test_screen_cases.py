"""The steady-growth screen on hand-made bars that pin each rule, and against a
brute-force Python version on random bars."""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickline.operators import screen
from tickline.schemas import DAILY_BAR_SCHEMA

D0 = dt.date(2024, 1, 2)
NAN = float("nan")

# ticker -> (closes, volumes or None, dates or None); volume 3000 and daily dates by default
CASES = {
    "GOOD": ([100, 102, 105], [3000, 2500, 4000], None),
    "JUMP": ([100, 110, 111], None, None),
    "RNDDN": ([100000, 109994], None, None),
    "HALF": ([100000, 109995], None, None),
    "RNDUP": ([100000, 109996], None, None),
    "DROP": ([100, 89, 97, 105], None, None),
    "FLAT": ([100, 101, 100], None, None),
    "DOWN": ([100, 99, 98], None, None),
    "V2000": ([100, 101], [2000, 3000], None),
    "V2001": ([100, 101], [2001, 3000], None),
    "ONE": ([100], None, None),
    "GAP": ([100, 105], None, [D0, dt.date(2024, 6, 3)]),
    "NULLMID": ([100, None, 200, 201], None, None),
    "NULLEND": ([100, 101, None], None, None),
    "NULLVOL": ([100, 101], [None, 3000], None),
    "NULLDAY": ([100, 101], None, [None, D0]),
    "NANMID": ([100, NAN, 101, 102], None, None),
    "ZERO1ST": ([0, 100, 101], None, None),
    "ZEROMID": ([100, 0, 101], None, None),
}
PASSING = {"GOOD": 3, "RNDDN": 2, "V2001": 2, "GAP": 2, "NULLMID": 4, "NULLVOL": 2, "NULLDAY": 2, "ZERO1ST": 3}


def case_rows():
    rows = []
    for ticker, (closes, vols, dates) in CASES.items():
        for i, c in enumerate(closes):
            d = dates[i] if dates else D0 + dt.timedelta(days=i)
            v = vols[i] if vols else 3000
            close = None if c is None else float(c)
            rows.append((d, close, close, close, close, None if v is None else float(v), ticker))
    return rows


def test_hand_made_cases(spark):
    bars = spark.createDataFrame(case_rows(), DAILY_BAR_SCHEMA)
    out = screen.steady_growth_screen(bars).collect()
    per_ticker = {}
    for r in out:
        per_ticker[r.ticker] = per_ticker.get(r.ticker, 0) + 1
    assert per_ticker == PASSING
    assert len(out) == 20
    good = {r.min_volume for r in out if r.ticker == "GOOD"}
    assert good == {2500.0}
    assert {r.min_volume for r in out if r.ticker == "NULLVOL"} == {3000.0}


def test_repeats_and_conflicts(spark):
    rows = case_rows()
    good = [r for r in rows if r[6] == "GOOD"]
    # an identical repeat changes nothing; a corrected copy of one bar fails the ticker
    repeated = rows + good
    bars = spark.createDataFrame(repeated, DAILY_BAR_SCHEMA)
    assert screen.steady_growth_screen(bars).where("ticker = 'GOOD'").count() == 3
    changed = list(good[1])
    changed[4] = 103.0
    bars = spark.createDataFrame(rows + [tuple(changed)], DAILY_BAR_SCHEMA)
    assert screen.steady_growth_screen(bars).where("ticker = 'GOOD'").count() == 0


def test_tighter_thresholds_give_a_subset(spark):
    bars = spark.createDataFrame(case_rows(), DAILY_BAR_SCHEMA)
    loose = {(r.ticker, r.time) for r in screen.steady_growth_screen(bars, 15, 0, 1000).collect()}
    tight = {(r.ticker, r.time) for r in screen.steady_growth_screen(bars, 5, 1, 2600).collect()}
    assert tight <= loose
    assert tight != loose


def _move(c, p):
    if c is None or p is None or p == 0:
        return None
    x = (c - p) * 100.0 / p
    if math.isnan(x):
        return x
    return abs(float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)))


def brute_force_screen(rows, limit=10.0, gain=0.0, floor=2000.0):
    """The screen's rules written directly in Python, one ticker at a time."""
    distinct = set()
    for r in rows:
        distinct.add(tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in r))
    by_ticker = {}
    for r in distinct:
        by_ticker.setdefault(r[6], []).append(r)
    out = set()
    for ticker, bars in by_ticker.items():
        times = [b[0] for b in bars]
        if len(times) != len(set(times)):
            continue
        bars.sort(key=lambda b: (b[0] is not None, b[0] or dt.date.min))
        closes = [None if b[4] is None else (NAN if b[4] == "nan" else b[4]) for b in bars]
        moves = [_move(closes[i], closes[i - 1]) for i in range(1, len(closes))]
        moves = [m for m in moves if m is not None]
        if not moves:
            continue
        biggest = NAN if any(math.isnan(m) for m in moves) else max(moves)
        if not biggest < limit:
            continue
        if closes[0] is None or closes[-1] is None or not (closes[-1] - closes[0] > gain):
            continue
        vols = [b[5] for b in bars if b[5] is not None]
        if not vols or not min(vols) > floor:
            continue
        for b, c in zip(bars, closes):
            out.add((b[0], ticker, c if c is None or not math.isnan(c) else "nan", min(vols)))
    return out


close_values = st.one_of(
    st.integers(min_value=0, max_value=2000).map(lambda x: x * 50.0), st.none(), st.just(NAN),
    st.sampled_from([100000.0, 109994.0, 109995.0, 109996.0]),
)
bar_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=0, max_value=8).map(lambda i: D0 + dt.timedelta(days=i))),
        close_values,
        st.one_of(st.none(), st.sampled_from([0.0, 1500.0, 2000.0, 2001.0, 5000.0])),
        st.sampled_from(["AAA", "BBB", "CCC"]),
    ),
    max_size=30,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bar_rows)
def test_matches_brute_force(spark, raw):
    rows = [(d, c, c, c, c, v, t) for d, c, v, t in raw]
    bars = spark.createDataFrame(rows, DAILY_BAR_SCHEMA)
    got = set()
    for r in screen.steady_growth_screen(bars).collect():
        c = r.close if r.close is None or not math.isnan(r.close) else "nan"
        got.add((r.time, r.ticker, c, r.min_volume))
    assert got == brute_force_screen(rows)


def bar(day, close, ticker="A", volume=5000.0):
    return (None if day is None else dt.date(2024, 1, day), close, close, close, close, volume, ticker)


def test_sql_over_named_tables_keeps_each_callers_rows(spark):
    from tickline.operators.selection import sql_over_tables

    one, two = (spark.createDataFrame([bar(2, c)], DAILY_BAR_SCHEMA) for c in (1.0, 2.0))
    first = sql_over_tables(spark, "SELECT close FROM {prices}", prices=one)
    second = sql_over_tables(spark, "SELECT close FROM {prices}", prices=two)
    assert (first.first()[0], second.first()[0]) == (1.0, 2.0)


def test_a_gain_that_is_not_a_number_fails(spark):
    rows = [bar(1, float("nan")), bar(2, None), bar(3, 10.0), bar(4, 10.5), bar(1, 10.0, "B"), bar(2, 10.5, "B")]
    kept = screen.steady_growth_screen(spark.createDataFrame(rows, DAILY_BAR_SCHEMA)).collect()
    assert {r.ticker for r in kept} == {"B"}


def test_top_movers_ignore_bars_without_a_time(spark, scratch):
    from tickline.plans.screens import daily_top_movers

    rows = [bar(None, 50.0), bar(2, 100.0), bar(3, 101.0), bar(None, 1.0, "B"), bar(None, 2.0, "B"), bar(2, 5.0, "B"), bar(3, 6.0, "B")]
    spark.createDataFrame(rows, DAILY_BAR_SCHEMA).write.parquet(f"{scratch}/daily_bars.parquet")
    assert [tuple(r) for r in daily_top_movers(spark, scratch).collect()] == [(dt.date(2024, 1, 3), 1, "A", 1.0)]


def test_preview_and_union(spark):
    from tickline.operators.selection import preview, union_batches

    rows = [(dt.date(2024, 1, 3), 1.0, 1.0, 1.0, 1.0, 1.0, "B"), (None, 1.0, 1.0, 1.0, 1.0, 1.0, "B"),
            (dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, "A")]
    df = spark.createDataFrame(rows, DAILY_BAR_SCHEMA)
    both = union_batches(df, df)
    assert both.count() == 6
    assert [(r.ticker, r.time) for r in preview(both, 3).collect()] == [("A", dt.date(2024, 1, 2)), ("A", dt.date(2024, 1, 2)), ("B", None)]
