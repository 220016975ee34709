"""Schemas and column orders shared by every reader, operator and sink.

All fields are nullable: feeds and files deliver holes, and the operators
decide what a hole means instead of the reader rejecting the row.
"""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Bar columns in the order the landed CSV files bind them by position.
BAR_COLUMNS = ("time", "open", "high", "low", "close", "volume", "ticker")
PRICE_COLUMNS = ("open", "high", "low", "close", "volume")

# Columns of the steady-growth screen result table.
SCREEN_COLUMNS = ("time", "ticker", "close", "min_volume")


def _bar_schema(time_type):
    return StructType(
        [StructField("time", time_type, True)]
        + [StructField(name, DoubleType(), True) for name in PRICE_COLUMNS]
        + [StructField("ticker", StringType(), True)]
    )


DAILY_BAR_SCHEMA = _bar_schema(DateType())
HOURLY_BAR_SCHEMA = _bar_schema(TimestampNTZType())


def bar_schema(resolution="1D"):
    """The fixed bar schema for a resolution: '1D' has DATE times, '1H' wall-clock timestamps.

    Picking the schema by resolution matters: reading hourly text with the daily
    schema silently truncates every timestamp to its date.
    """
    if resolution.upper() in ("1D", "D", "DAY", "DAILY"):
        return DAILY_BAR_SCHEMA
    if resolution.upper() in ("1H", "H", "HOUR", "HOURLY"):
        return HOURLY_BAR_SCHEMA
    raise ValueError(f"unknown bar resolution {resolution!r}; use '1D' or '1H'")


TRADE_SCHEMA = StructType(
    [
        StructField("trade_id", LongType(), True),
        StructField("ticker", StringType(), True),
        StructField("ts", TimestampNTZType(), True),
        StructField("seq", LongType(), True),
        StructField("price", DoubleType(), True),
        StructField("volume", DoubleType(), True),
        StructField("side", StringType(), True),
        StructField("received_at", TimestampNTZType(), True),
    ]
)
TRADE_COLUMNS = tuple(f.name for f in TRADE_SCHEMA.fields)

QUOTE_SCHEMA = StructType(
    [
        StructField("ticker", StringType(), True),
        StructField("time", TimestampNTZType(), True),
        StructField("price", DoubleType(), True),
    ]
)

QUOTE_MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType(), True),
        StructField("publish_time", TimestampNTZType(), True),
        StructField("attempt", LongType(), True),
        StructField("value", BinaryType(), True),
    ]
)

# Wire format of a quote's time field: exchange wall clock, whole seconds.
QUOTE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
