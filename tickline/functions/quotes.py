"""Quote messages: UTF-8 JSON objects ``{"ticker": ..., "time": "yyyy-MM-dd HH:mm:ss", "price": ...}``.

Decoding is strict. A body must be valid UTF-8 and exactly one JSON object that
a standard parser accepts (no single quotes, ``nan`` or ``None``, no duplicate
keys, nothing after the object); ``ticker`` must be a non-empty JSON string, ``time`` a string of exactly
``yyyy-MM-dd HH:mm:ss`` naming a real time, and ``price`` a JSON number. Other
keys and key order do not matter. Parsing goes through Spark's VARIANT type,
which keeps each value's JSON type so that ``5`` is not taken for ``"5"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.functions.text import HOUR_TIME

# Reasons a message is set aside, checked in this order.
NOT_JSON = "not_json"
NO_TICKER = "no_ticker"
BAD_TIME = "bad_time"
BAD_PRICE = "bad_price"

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field_checks(doc: Column):
    """Per-field checks and parsed values over a parsed document column."""
    ticker_v = F.try_variant_get(doc, "$.ticker", "variant")
    time_v = F.try_variant_get(doc, "$.time", "variant")
    price_v = F.try_variant_get(doc, "$.price", "variant")
    ticker = F.try_variant_get(doc, "$.ticker", "string")
    time_text = F.try_variant_get(doc, "$.time", "string")
    price = F.try_variant_get(doc, "$.price", "double")
    time_ts = time_text.try_cast("timestamp_ntz")
    return {
        "_is_object": F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False)),
        "_ticker_ok": F.coalesce((F.schema_of_variant(ticker_v) == "STRING") & (F.length(ticker) > 0), F.lit(False)),
        "_time_ok": F.coalesce(
            (F.schema_of_variant(time_v) == "STRING") & time_text.rlike(HOUR_TIME) & time_ts.isNotNull(), F.lit(False)
        ),
        "_price_ok": F.coalesce(F.schema_of_variant(price_v).rlike(_NUMBER_TYPE) & price.isNotNull(), F.lit(False)),
        "_ticker": ticker,
        "_time": time_ts,
        "_price": price,
    }


def _parsed(value) -> Column:
    """The message body as a VARIANT when it is UTF-8 and exactly one JSON value, else NULL."""
    text = _col(value).cast("string")
    # Exactly one JSON value: in brackets it is an array of one element, and it can stand as
    # the value of a key. Text after a complete object passes one of these at most.
    single = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & F.try_parse_json(
        F.concat(F.lit('{"v":'), text, F.lit("}"))
    ).isNotNull()
    return F.when(F.is_valid_utf8(text) & F.coalesce(single, F.lit(False)), F.try_parse_json(text))


def _packed(doc: Column, checks: dict) -> Column:
    reason = (
        F.when(doc.isNull() | ~checks["_is_object"], F.lit(NOT_JSON))
        .when(~checks["_ticker_ok"], F.lit(NO_TICKER))
        .when(~checks["_time_ok"], F.lit(BAD_TIME))
        .when(~checks["_price_ok"], F.lit(BAD_PRICE))
    )
    valid = reason.isNull()
    return F.struct(
        F.when(valid, checks["_ticker"]).alias("ticker"),
        F.when(valid, checks["_time"]).alias("time"),
        F.when(valid, checks["_price"]).alias("price"),
        reason.alias("reason"),
    )


def decoded_quote(value) -> Column:
    """A struct ``(ticker, time, price, reason)`` for a message body.

    ``reason`` is NULL for a valid quote; otherwise it names the first failed
    check (not_json, no_ticker, bad_time, bad_price) and the other fields are NULL.
    As one expression the parse is repeated for every field; over a frame,
    ``with_decoded_quote`` parses each body once.
    """
    doc = _parsed(value)
    return _packed(doc, _field_checks(doc))


def with_decoded_quote(df: DataFrame, value_col: str = "value", out: str = "q") -> DataFrame:
    """``df`` with a ``(ticker, time, price, reason)`` struct column ``out`` decoded from ``value_col``.

    The parsed document and the field checks are separate columns, so the
    optimizer keeps one parse per message instead of inlining it into every use.
    """
    staged = df.withColumn("_doc", _parsed(value_col))
    checks = _field_checks(F.col("_doc"))
    staged = staged.withColumns(checks)
    packed = _packed(F.col("_doc"), {k: F.col(k) for k in checks})
    # The decoded struct leaves through a generator: filters on it (valid only,
    # reason) then stay above the parse instead of being pushed below it with
    # the whole parse inlined into the predicate.
    generated = staged.select(*df.columns, F.inline(F.array(F.struct(packed.alias("_decoded")))))
    return generated.withColumnRenamed("_decoded", out)


def quote_json(ticker, time, price) -> Column:
    """The JSON text of a quote; ``time`` is written as ``yyyy-MM-dd HH:mm:ss``, whatever the session's zone."""
    return F.to_json(
        F.struct(
            _col(ticker).alias("ticker"),
            F.left(_col(time).cast("string"), F.lit(19)).alias("time"),
            _col(price).alias("price"),
        )
    )


def encode_quote(ticker, time, price) -> Column:
    """The UTF-8 bytes of a quote message."""
    return F.encode(quote_json(ticker, time, price), "UTF-8")
