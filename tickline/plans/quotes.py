"""Quote message jobs: decoding, encoding, stamping and chart datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.operators import quotes
from tickline.sources.sinks import publish_quotes
from tickline.sources.symbols import symbol_list
from tickline.sources.tables import fresh_location, read_table


def decode_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote message as typed fields, with the reason a malformed one was rejected."""
    return quotes.decode_quotes(read_table(spark, tables_dir, "quote_messages"))


def encode_quotes_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid quotes re-encoded as messages; decoding each new message must give the row back."""
    valid = quotes.valid_quotes(read_table(spark, tables_dir, "quote_messages"))
    return quotes.encode_quotes(valid).select("msg_id", "ticker", "time", "price", "value")


def quote_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid quotes whose trade time is after, or more than a day before, their publish time."""
    return quotes.quote_time_anomalies(read_table(spark, tables_dir, "quote_messages"))


def stamp_trade_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll trades stamped with the poll's date, flagging stamps after the poll."""
    stamped = quotes.stamp_trade_time(read_table(spark, tables_dir, "intraday_polls"))
    return stamped.select("poll_id", "ticker", "price", "trade_time", "stale")


def encode_poll_messages(spark: SparkSession, tables_dir: str, format="parquet", **topic) -> DataFrame:
    """Poll rows that can be stamped truthfully, published as quote messages.

    ``format`` and the options in ``topic`` name where to publish; without options it is a new folder. The
    other rows are stored with their poll_id and the reason.
    """
    good, bad = quotes.split_poll_messages(read_table(spark, tables_dir, "intraday_polls"))
    location = fresh_location(spark, "poll-messages")
    good.select("poll_id", "ticker", "time", "price", "value").write.parquet(f"{location}/messages")
    bad.write.parquet(f"{location}/set_aside")
    messages = spark.read.parquet(f"{location}/messages")
    publish_quotes(messages, format, **(topic or {"path": f"{location}/topic"}))
    return messages


def hourly_chart_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last quoted price of each watched ticker in each clock hour."""
    watchlist = symbol_list(read_table(spark, tables_dir, "symbol_files"), "watchlist")
    valid = quotes.valid_quotes(read_table(spark, tables_dir, "quote_messages"))
    return quotes.hourly_chart_series(valid, watchlist)



# DuckDB restatements over views named like the tables; used to check the plans.
_WS = "' ' || chr(9) || chr(10) || chr(13)"

STAMP_TRADE_TIME_SQL = f"""
WITH p AS (SELECT *, trim(time, {_WS}) AS t FROM intraday_polls),
q AS (SELECT *, CASE WHEN regexp_full_match(t, '\\d{{1,2}}:\\d{{1,2}}(:\\d{{1,2}})?') THEN string_split(t, ':') END AS parts FROM p),
s AS (SELECT *, CAST(parts[1] AS INT) AS h, CAST(parts[2] AS INT) AS m, coalesce(CAST(parts[3] AS INT), 0) AS sec FROM q),
st AS (SELECT *, CASE WHEN h <= 23 AND m <= 59 AND sec <= 59
                      THEN CAST(CAST(polled_at AS DATE) AS TIMESTAMP) + to_seconds(h * 3600 + m * 60 + sec) END AS trade_time
       FROM s)
SELECT poll_id, ticker, price, trade_time, trade_time > polled_at AS stale FROM st
"""

ENCODE_POLL_MESSAGES_SQL = f"""
SELECT poll_id, ticker, trade_time AS time, price FROM ({STAMP_TRADE_TIME_SQL.replace("SELECT poll_id, ticker, price, trade_time, trade_time > polled_at AS stale FROM st", "SELECT * FROM st")})
WHERE trade_time IS NOT NULL AND trade_time <= polled_at AND price IS NOT NULL
"""

_DECODED = """
WITH raw AS (SELECT *, CASE WHEN octet_length(value) > 0 THEN try(decode(value)) END AS txt FROM quote_messages),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                      AND NOT regexp_matches(txt, '(?i)[:\\[,]\\s*-?(nan|inf|infinity)\\s*[,}\\]]') THEN txt END AS doc
      FROM raw),
k AS (
  SELECT *,
    json_type(doc, '$.ticker') = 'VARCHAR' AND length(json_extract_string(doc, '$.ticker')) > 0 AS ticker_ok,
    json_type(doc, '$.time') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(doc, '$.time'), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      AND try_cast(json_extract_string(doc, '$.time') AS TIMESTAMP) IS NOT NULL AS time_ok,
    json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AS price_ok
  FROM j
),
decoded AS (
  SELECT msg_id, publish_time, value,
    CASE WHEN doc IS NULL THEN 'not_json' WHEN NOT coalesce(ticker_ok, false) THEN 'no_ticker'
         WHEN NOT coalesce(time_ok, false) THEN 'bad_time' WHEN NOT coalesce(price_ok, false) THEN 'bad_price' END AS reason,
    json_extract_string(doc, '$.ticker') AS d_ticker,
    try_cast(json_extract_string(doc, '$.time') AS TIMESTAMP) AS d_time,
    try_cast(json_extract(doc, '$.price') AS DOUBLE) AS d_price
  FROM k
)"""

DECODE_QUOTES_SQL = _DECODED + """
SELECT msg_id, CASE WHEN reason IS NULL THEN d_ticker END AS ticker, CASE WHEN reason IS NULL THEN d_time END AS time,
       CASE WHEN reason IS NULL THEN d_price END AS price, reason FROM decoded
"""

_VALID = _DECODED + """, valid AS (SELECT msg_id, publish_time, d_ticker AS ticker, d_time AS time, d_price AS price
                                    FROM decoded WHERE reason IS NULL)"""

QUOTE_TIME_ANOMALIES_SQL = _VALID + """
SELECT msg_id, ticker, time, publish_time, CASE WHEN time > publish_time THEN 'future' ELSE 'stale' END AS kind
FROM valid WHERE time > publish_time OR epoch_us(publish_time) - epoch_us(time) > 86400000000
"""

ENCODE_QUOTES_ROUNDTRIP_SQL = _VALID + " SELECT msg_id, ticker, time, price FROM valid"

HOURLY_CHART_DATASET_JOB_SQL = _VALID + """,
w AS (SELECT DISTINCT t AS ticker FROM (
        SELECT unnest(string_split_regex(line, '[ \\t\\r\\n\\f\\v]+')) AS t FROM symbol_files WHERE list_name = 'watchlist'
      ) WHERE t <> ''),
r AS (SELECT ticker, date_trunc('hour', time) AS hour, time, price,
             row_number() OVER (PARTITION BY ticker, date_trunc('hour', time) ORDER BY time DESC, price DESC) AS rn
      FROM valid WHERE ticker IN (SELECT ticker FROM w))
SELECT ticker, hour, time, price FROM r WHERE rn = 1
"""


