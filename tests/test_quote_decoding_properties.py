"""Strict quote decoding against a brute-force Python decoder on generated bodies.

Every body here is made up by the test.
"""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickline.operators import quotes

TIME_FORM = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")


def _reject_constant(name):
    raise ValueError(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def python_reason(body: bytes):
    """The decoding rules written directly with Python's json module."""
    try:
        text = body.decode("utf-8")
        doc = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=_no_duplicates)
    except (UnicodeDecodeError, ValueError):
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    ticker = doc.get("ticker")
    if not isinstance(ticker, str) or ticker == "":
        return "no_ticker"
    time = doc.get("time")
    if not isinstance(time, str) or not TIME_FORM.fullmatch(time):
        return "bad_time"
    try:
        dt.datetime.strptime(time, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return "bad_time"
    price = doc.get("price")
    if isinstance(price, bool) or not isinstance(price, (int, float)):
        return "bad_price"
    return None


MISSING = object()
tickers = st.one_of(st.just(MISSING), st.none(), st.just(""), st.sampled_from(["AAA", "fpt", "Q1X", "Tiếng"]), st.integers(0, 9))
times = st.one_of(
    st.just(MISSING), st.none(), st.integers(0, 9),
    st.sampled_from(["2024-02-28 14:45:01", "2024-02-30 10:00:00", "2024-02-28T14:45:01", "2024-2-8 1:2:3", "24:00", ""]),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 1, 1)).map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
)
prices = st.one_of(
    st.just(MISSING), st.none(), st.booleans(), st.just("1.5"),
    st.integers(-10**6, 10**9), st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False),
)
damage = st.sampled_from(["none", "none", "none", "truncate", "single_quotes", "trailing", "nan", "array", "spaces"])


def build(ticker, time, price, extra, how) -> bytes:
    doc = {}
    for key, value in (("ticker", ticker), ("time", time), ("price", price)):
        if value is not MISSING:
            doc[key] = value
    if extra:
        doc["note"] = "x" * extra
    text = json.dumps(doc, ensure_ascii=False)
    if how == "truncate":
        text = text[: max(0, len(text) // 2)]
    elif how == "single_quotes":
        text = text.replace('"', "'")
    elif how == "trailing":
        text = text + ' {"x": 1}'
    elif how == "nan":
        text = text[:-1] + (', "price": nan}' if doc else '"price": nan}')
    elif how == "array":
        text = "[" + text + "]"
    elif how == "spaces":
        text = "  " + text + " \n"
    return text.encode("utf-8")


bodies = st.lists(st.builds(build, tickers, times, prices, st.integers(0, 3), damage), min_size=1, max_size=25)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies)
def test_decode_matches_python(spark, values):
    df = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), 1, bytearray(v)) for i, v in enumerate(values)],
        "msg_id long, publish_time timestamp_ntz, attempt int, value binary",
    )
    got = {r.msg_id: r.reason for r in quotes.decode_quotes(df).collect()}
    want = {i: python_reason(v) for i, v in enumerate(values)}
    assert got == want, [(values[i], got[i], want[i]) for i in got if got[i] != want[i]]


def python_stamp(day: dt.date, text):
    """Time-of-day stamping written directly in Python."""
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    m = re.fullmatch(r"(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?", t)
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return dt.datetime.combine(day, dt.time(h, mi, s))


time_texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789: \t", max_size=9),
    st.builds(lambda h, m, s, pad: f"{pad}{h}:{m}:{s}{pad}", st.integers(0, 30), st.integers(0, 70), st.integers(0, 70), st.sampled_from(["", " ", "\t"])),
    st.builds(lambda h, m: f"{h:02d}:{m:02d}", st.integers(0, 25), st.integers(0, 61)),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(time_texts, min_size=1, max_size=30))
def test_stamps_match_python(spark, texts):
    polled = dt.datetime(2024, 1, 16, 12, 0)
    df = spark.createDataFrame(
        [(i, polled, "A", t, 1.0, 1.0) for i, t in enumerate(texts)],
        "poll_id long, polled_at timestamp_ntz, ticker string, time string, price double, volume double",
    )
    got = {r.poll_id: r.trade_time for r in quotes.stamp_trade_time(df).collect()}
    want = {i: python_stamp(polled.date(), t) for i, t in enumerate(texts)}
    assert got == want, [(texts[i], got[i], want[i]) for i in got if got[i] != want[i]]


DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def _py_date(field, exact):
    if field is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})", field) if exact else re.match(r"(\d{4}-\d{2}-\d{2})", field)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def python_line(line):
    """(parsed bar, reason) of one landed daily line, or None for a skipped line."""
    text = line[:-1] if line.endswith("\r") else line
    if text.strip(" \t\r\n\f\v") == "":
        return None
    fields = text.split(",")
    f = [fields[i] if i < len(fields) else None for i in range(7)]
    nums = [float(x) if x is not None and DECIMAL.fullmatch(x) else None for x in f[1:6]]
    parsed = (_py_date(f[0], exact=False), *nums, f[6] if f[6] not in (None, "") else None)
    well_formed = (
        len(fields) == 7 and '"' not in text
        and (f[0] == "" or _py_date(f[0], exact=True) is not None)
        and all(x == "" or DECIMAL.fullmatch(x) for x in f[1:6])
    )
    reason = "corrupt" if not well_formed else "no_ticker" if f[6] == "" else "no_time" if f[0] == "" else None
    return parsed, reason


fields_text = st.one_of(
    st.text(alphabet="0123456789.-+eE x", max_size=8),
    st.sampled_from(["", "oops", "1.23E+05", "2024-02-28", "2024-02-30", "2024-02-28 00:00:00", '"1"', "AAA"]),
)
lines = st.builds(
    lambda parts, cr: ",".join(parts) + ("\r" if cr else ""),
    st.lists(fields_text, min_size=1, max_size=9),
    st.booleans(),
)
