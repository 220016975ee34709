"""Structured Streaming jobs.

Watermarks need an instant (``TIMESTAMP``) while exchange times are wall-clock
``TIMESTAMP_NTZ``. ``event_instant`` reads the wall clock as UTC, a fixed zone,
so no daylight-saving jump in the session zone can move a bucket; ``wall_clock``
turns it back.

Tables that must count every row, however late, store arrivals by day and rebuild the
days that a batch touches. Only jobs that are defined by a lateness allowance drop rows behind it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from tickline.functions.moves import pct_move
from tickline.functions.quotes import with_decoded_quote
from tickline.functions.times import (
    from_wall_micros,
    hour_start,
    is_weekday,
    seconds_between,
    timestamp_literal,
    trade_date,
    wall_micros,
    whole_second,
)
from tickline.operators import bars as bar_ops
from tickline.operators import screen as screen_ops
from tickline.operators.quotes import POLL_HOURS, distinct_quotes, encode_quotes, scheduled_snapshots
from tickline.operators.repair import is_sound_price
from tickline.operators.segments import SEGMENT_COLUMNS, merged_segments, week_of, weekly_segments
from tickline.operators.selection import restrict_to_symbols
from tickline.schemas import BAR_COLUMNS, DAILY_BAR_SCHEMA, HOURLY_BAR_SCHEMA, PRICE_COLUMNS, bar_schema
from tickline.sources.bar_csv import CORRUPT, NO_TICKER, NO_TIME, accepted_hourly_lines
from tickline.streaming.io import day_rebuilder, read_log, read_table_or_empty, run_available, store_by_month, table_replacer

LATE_AFTER_S = 900


def event_instant(ts) -> Column:
    """A wall-clock timestamp as an instant, reading it as UTC."""
    return F.timestamp_micros(wall_micros(ts))


def wall_clock(instant) -> Column:
    """The inverse of ``event_instant``."""
    instant = F.col(instant) if isinstance(instant, str) else instant
    return from_wall_micros(F.unix_micros(instant))


# ---------------------------------------------------------------- quote topic


QUOTE_TABLE_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("time", TimestampNTZType()),
        StructField("price", DoubleType()),
        StructField("msg_id", LongType()),
    ]
)
QUARANTINE_SCHEMA = StructType([StructField("msg_id", LongType()), StructField("reason", StringType())])


def load_quote_topic(messages: DataFrame, table_path: str, quarantine_path: str, checkpoint: str) -> None:
    """Append decoded quotes to the quote table and malformed messages to quarantine.

    Each batch writes its distinct quotes (smallest msg_id each); ``quote_table``
    reduces across batches, so retry repeats and restarts add no rows.
    """
    spark = messages.sparkSession
    decoded = with_decoded_quote(messages.select("msg_id", "value")).drop("value")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # one decode feeds both outputs of the micro-batch
        try:
            valid = batch.where(F.col("q.reason").isNull()).select("q.ticker", "q.time", "q.price", "msg_id")
            distinct_quotes(valid).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
            bad = batch.where(F.col("q.reason").isNotNull()).select("msg_id", F.col("q.reason").alias("reason"))
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run_available(decoded.writeStream.foreachBatch(write), checkpoint)


def quote_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The quote table: one row per distinct (ticker, time, price) with its smallest msg_id."""
    return distinct_quotes(read_log(spark, table_path, QUOTE_TABLE_SCHEMA)).select("ticker", "time", "price", "msg_id")


def upsert_latest_quotes(messages: DataFrame, table: str, checkpoint: str) -> None:
    """Keep a table with one current quote per ticker from the topic: later time wins, then higher price.

    The stream's state is one row per ticker, and each batch replaces the table with it.
    """
    valid = with_decoded_quote(messages.select("msg_id", "value")).where(F.col("q.reason").isNull())
    best = valid.groupBy(F.col("q.ticker").alias("ticker")).agg(
        F.max(F.struct(F.col("q.time").alias("time"), F.col("q.price").alias("price"), (-F.col("msg_id")).alias("neg_id"))).alias("s")
    )
    flat = best.select("ticker", "s.time", "s.price", (-F.col("s.neg_id")).alias("msg_id"))
    run_available(flat.writeStream.outputMode("complete").foreachBatch(table_replacer(table)), checkpoint)


def current_quote_table(spark: SparkSession, table: str) -> DataFrame:
    """The current-quote table keyed by ticker."""
    return read_table_or_empty(spark, table, QUOTE_TABLE_SCHEMA)


# ------------------------------------------------------------ landed bar files

LANDED_BAR_SCHEMA = StructType(
    HOURLY_BAR_SCHEMA.fields + [StructField("file_name", StringType()), StructField("line_no", IntegerType())]
)
REJECTED_LINE_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", IntegerType()), StructField("reason", StringType()), StructField("line", StringType())]
)


def load_landed_bar_lines(lines: DataFrame, table_path: str, rejects_path: str, checkpoint: str, prefix: str = "daily/") -> None:
    """Append accepted hourly bar lines to the bar table and set bad lines aside.

    The file source records every file it has read in the checkpoint, so a
    restart loads each file exactly once; the per-batch writes make replays idempotent.
    """
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the micro-batch feeds both the table and the rejects
        try:
            good, bad = accepted_hourly_lines(batch, prefix)
            good.select(*[f.name for f in LANDED_BAR_SCHEMA.fields]).write.mode("overwrite").parquet(
                f"{table_path}/batch_id={batch_id}"
            )
            bad.write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run_available(lines.writeStream.foreachBatch(write), checkpoint)


def landed_bar_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_log(spark, table_path, LANDED_BAR_SCHEMA).drop("batch_id")


def load_bars_on_arrival(
    spark: SparkSession, csv_folder: str, table_path: str, checkpoint: str, resolution: str = "1H", rejects_path: str | None = None
) -> None:
    """Add each newly landed bar CSV file to the bar table, exactly once.

    Fields that don't parse become NULL. With ``rejects_path``, lines that have such fields, too few or too many of them, or no ticker or time
    are set aside there instead, with their file and the reason.
    """
    schema = bar_schema(resolution)
    reader = spark.readStream.option("header", True)
    if rejects_path is None:
        run_available(reader.schema(schema).csv(csv_folder).writeStream.format("parquet").option("path", table_path), checkpoint)
        return
    lines = reader.schema(StructType([*schema.fields, StructField("line", StringType())])).option("columnNameOfCorruptRecord", "line").csv(csv_folder)
    reason = F.when(F.col("line").isNotNull(), CORRUPT).when(F.col("ticker").isNull(), NO_TICKER).when(F.col("time").isNull(), NO_TIME)
    judged = lines.select("*", F.url_decode("_metadata.file_path").alias("file_path"), reason.alias("reason"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the files are parsed once for both tables
        try:
            good, bad = batch.where("reason IS NULL"), batch.where("reason IS NOT NULL")
            good.select(*BAR_COLUMNS, "file_path").write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
            bad.select("file_path", "reason", "line", *BAR_COLUMNS).write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    run_available(judged.writeStream.foreachBatch(write), checkpoint)


# ---------------------------------------------------------------- tick stream


def live_latest_quotes(trades: DataFrame, watchlist: DataFrame, table: str, checkpoint: str) -> None:
    """Keep a table of each watched ticker's latest priced trade by (ts, seq), whatever the arrival order.

    A maximum is unchanged by copies and by late older trades, so the state is
    one row per watched ticker.
    """
    watched = restrict_to_symbols(trades.where(F.col("price").isNotNull()), watchlist)
    latest = watched.groupBy("ticker").agg(F.max(F.struct("ts", "seq", "price")).alias("s"))
    flat = latest.select("ticker", F.col("s.ts").alias("time"), F.col("s.price").alias("price"), F.col("s.seq").alias("seq"))
    run_available(flat.writeStream.outputMode("complete").foreachBatch(table_replacer(table)), checkpoint)


LATEST_QUOTE_SCHEMA = StructType(
    [StructField("ticker", StringType()), StructField("time", TimestampNTZType()), StructField("price", DoubleType()), StructField("seq", LongType())]
)


def latest_quote_table(spark: SparkSession, table: str) -> DataFrame:
    return read_table_or_empty(spark, table, LATEST_QUOTE_SCHEMA)


PROGRESS_SCHEMA = "batch_id long, trades long, dropped_late long"


def live_hourly_bars(
    trades: DataFrame, watchlist: DataFrame, output_path: str, checkpoint: str, lateness: str = "15 minutes", progress_path: str | None = None
) -> None:
    """Hourly OHLCV bars of watched tickers; an hour is written once the watermark
    (latest trade time minus ``lateness``) passes its end. Trades behind the watermark are dropped.

    With ``progress_path``, the number of trades read and of those dropped as late is added there for every batch.
    """
    watched = restrict_to_symbols(trades, watchlist).withColumn("_event", event_instant("ts"))
    deduped = watched.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["trade_id"])
    bars = deduped.groupBy("ticker", F.window("_event", "1 hour").alias("w")).agg(*bar_ops.ohlcv_aggregates())
    out = bars.select(wall_clock(F.col("w.start")).alias("time"), *PRICE_COLUMNS, "ticker")
    query = run_available(out.writeStream.outputMode("append").format("parquet").option("path", output_path), checkpoint)
    if progress_path and query.recentProgress:
        batches = [(p.batchId, p.numInputRows, sum(s.numRowsDroppedByWatermark for s in p.stateOperators)) for p in query.recentProgress]
        trades.sparkSession.createDataFrame(batches, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(progress_path)


def stream_daily_bars(trades: DataFrame, universe: DataFrame, store: str, table: str, checkpoint: str) -> None:
    """Keep a table of daily bars of universe tickers current, partitioned by month.

    Every trade counts, however late it arrives: what bars need of the arrivals is stored under their trade date,
    and the dates that a batch touches are built again from all of their trades.
    """
    kept = restrict_to_symbols(trades, universe).select(*bar_ops.BAR_TRADE_COLUMNS, trade_date("ts").alias("day"))

    def build(rows: DataFrame) -> DataFrame:
        once = bar_ops.distinct_trades(bar_ops.trades_by_hour(rows), "day", "hour")
        return bar_ops.daily_bars(once, dedupe=False, by_day=True)

    run_available(kept.writeStream.foreachBatch(day_rebuilder(store, table, "day", "time", build)), checkpoint)


def stream_bar_table(spark: SparkSession, table: str) -> DataFrame:
    return read_table_or_empty(spark, table, DAILY_BAR_SCHEMA).select(*BAR_COLUMNS)


INGEST_SCHEMA = "arrival_hour timestamp_ntz, rows long, new_trades long, late long, arrival_day date"


def ingest_counts(trades: DataFrame, store: str, table: str, checkpoint: str, late_after_s: float = LATE_AFTER_S) -> None:
    """Per arrival hour: all rows, first arrivals of a trade_id, and late first arrivals.

    Copies of a trade carry the arrival time of the first, so the arrival days that a batch
    touches are counted again from all of their rows, whatever order the files came in.
    """

    def build(rows: DataFrame) -> DataFrame:
        trades = rows.groupBy("trade_id", hour_start("received_at").alias("arrival_hour")).agg(
            F.count(F.lit(1)).alias("n"), F.max(seconds_between("received_at", "ts")).alias("lag")
        )
        counts = trades.groupBy("arrival_hour").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("new_trades"), F.count_if(F.col("lag") > F.lit(float(late_after_s))).alias("late")
        )
        return counts.withColumn("arrival_day", F.to_date("arrival_hour"))

    arrivals = trades.select("trade_id", "received_at", "ts", trade_date("received_at").alias("day"))
    run_available(arrivals.writeStream.foreachBatch(day_rebuilder(store, table, "day", "arrival_day", build)), checkpoint)


def ingest_count_table(spark: SparkSession, table: str) -> DataFrame:
    return read_table_or_empty(spark, table, INGEST_SCHEMA).select("arrival_hour", "rows", "new_trades", "late")


# ------------------------------------------------------------ body de-dup


MESSAGE_SCHEMA = StructType(
    [StructField("msg_id", LongType()), StructField("publish_time", TimestampNTZType()), StructField("value", BinaryType())]
)


def dedup_quote_stream(messages: DataFrame, store: str, table: str, checkpoint: str, window_s: int = 3600) -> None:
    """Append each message unless its exact body was published at most ``window_s`` before it.

    An earlier copy counts whether it was kept or not. Arrivals are stored by publish month; a batch is
    compared with itself and with the stored messages of the window before it, not with the whole
    history. Messages without a publish time are kept.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.select("msg_id", "publish_time", "value", F.to_date("publish_time").alias("day"))
        days = store_by_month(arrived, store, batch_id, "day")
        new = F.col("batch_id") == batch_id
        recent = F.lit(False)
        if days:
            first = read_log(spark, store, arrived.schema).where(new).agg(F.min("publish_time")).first()[0]
            since = first - timedelta(seconds=window_s)
            months = sorted({d.replace(day=1) for d in (since.date(), *days)})
            recent = (F.col("batch_id") < batch_id) & F.col("month").isin(months) & (F.col("publish_time") >= timestamp_literal(since))
        stored = read_log(spark, store, StructType([*arrived.schema.fields, StructField("month", DateType())])).where(new | recent)
        before = F.lag("publish_time").over(Window.partitionBy("value").orderBy("publish_time", "msg_id"))
        repeated = F.coalesce(wall_micros("publish_time") - wall_micros("before") <= window_s * 1_000_000, F.lit(False))
        kept = stored.withColumn("before", before).where(new & ~repeated)
        kept.select("msg_id", "publish_time", "value").write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    run_available(messages.writeStream.foreachBatch(write), checkpoint)


def dedup_table(spark: SparkSession, table: str) -> DataFrame:
    return read_log(spark, table, MESSAGE_SCHEMA).drop("batch_id")


# ------------------------------------------------------------ continuous screen

_STORED_BAR_SCHEMA = StructType([*DAILY_BAR_SCHEMA.fields, StructField("week", DateType()), StructField("month", DateType())])
_VERDICT_SCHEMA = "ticker string, min_volume double, passes boolean, batch_id long"


def continuous_screen(bars: DataFrame, folder: str, checkpoint: str) -> None:
    """Keep the steady-growth screen current as bars arrive.

    Bars are stored by month, and summed up per ticker and week. A batch reads only the stored bars of the weeks that it adds to,
    replaces their summaries, and judges the tickers it touches by theirs. Nothing reads the whole history. Bars may come late,
    repeat or contradict earlier ones.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.select(*BAR_COLUMNS, week_of(F.col("time")).alias("week"))
        # a whole week lies in the month of its Friday; undated bars have a partition of their own
        months = [d.replace(day=1) for d in store_by_month(arrived, f"{folder}/bars", batch_id, "week")]
        stored = read_log(spark, f"{folder}/bars", _STORED_BAR_SCHEMA).where(F.col("batch_id") <= batch_id)
        touched = stored.where(F.col("batch_id") == batch_id).select(F.col("ticker").alias("own"), F.col("week").alias("own_week")).distinct()
        weeks = stored.where(F.col("month").isin(months) | F.col("month").isNull()).join(
            touched, (F.col("ticker") == F.col("own")) & F.col("week").eqNullSafe(F.col("own_week")), "left_semi"
        )
        summaries = weekly_segments(screen_ops.collapse_bars(weeks.select(*BAR_COLUMNS)))
        summaries.write.mode("overwrite").parquet(f"{folder}/weeks/batch_id={batch_id}")
        log = read_log(spark, f"{folder}/weeks", summaries.schema).where(F.col("batch_id") <= batch_id)
        mine = log.join(touched.select(F.col("own").alias("ticker")).distinct(), "ticker", "left_semi")
        latest = mine.groupBy("ticker", "week").agg(F.max_by(F.struct(*SEGMENT_COLUMNS), "batch_id").alias("s")).select("ticker", "week", "s.*")
        verdicts = merged_segments(latest).select("ticker", "min_volume", screen_ops.passes().alias("passes"))
        verdicts.write.mode("overwrite").parquet(f"{folder}/verdicts/batch_id={batch_id}")

    run_available(bars.writeStream.foreachBatch(write), checkpoint)


def continuous_screen_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar of the tickers that pass by their latest verdict: time, ticker, close, min_volume."""
    verdicts = read_table_or_empty(spark, f"{folder}/verdicts", _VERDICT_SCHEMA)
    latest = verdicts.groupBy("ticker").agg(F.max_by(F.struct("passes", "min_volume"), "batch_id").alias("v"))
    passing = latest.where("v.passes").select("ticker", "v.min_volume")
    bars = read_log(spark, f"{folder}/bars", _STORED_BAR_SCHEMA).select("ticker", "time", "close").join(passing, "ticker")
    return bars.distinct().select("time", "ticker", "close", "min_volume")


# ---------------------------------------------------------------- live polls

POLL_MESSAGE_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("poll_time", TimestampNTZType()),
        StructField("time", TimestampNTZType()),
        StructField("price", DoubleType()),
        StructField("value", BinaryType()),
    ]
)


CLOCK_SCHEMA = StructType([StructField("clock", TimestampNTZType())])


def live_poll_messages(trades: DataFrame, watchlist: DataFrame, topic_path: str, checkpoint: str, hours=POLL_HOURS) -> None:
    """Publish, per watched ticker and weekday poll time, the latest same-day trade at that time.

    A poll is published once any trade was made or received at its time or later. Every trade counts, however
    late it arrives: watched trades are stored by day, and the polls of the days that a batch touches, or
    that were not all due before it, are built again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        clocks = f"{topic_path}/clock"
        batch.agg(F.max(F.greatest("ts", "received_at")).alias("clock")).write.mode("overwrite").parquet(f"{clocks}/batch_id={batch_id}")
        log = read_log(batch.sparkSession, clocks, CLOCK_SCHEMA)
        before, clock = log.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("clock"))), F.max("clock")).first()

        def build(rows: DataFrame) -> DataFrame:
            due = scheduled_snapshots(rows, hours).where(F.col("poll_time") <= timestamp_literal(clock))
            polled = due.select("ticker", "poll_time", whole_second("time").alias("time"), "price", trade_date("poll_time").alias("poll_day"))
            return encode_quotes(polled)

        watched = restrict_to_symbols(batch.where(F.col("price").isNotNull()), watchlist).withColumn("day", trade_date("ts"))
        kept = watched.where(is_weekday("day")).select("ticker", "ts", "seq", "price", "day")
        day_rebuilder(f"{topic_path}/trades", f"{topic_path}/messages", "day", "poll_day", build, [before.date()] if before else [])(kept, batch_id)

    run_available(trades.writeStream.foreachBatch(write), checkpoint)


def poll_topic(spark: SparkSession, topic_path: str) -> DataFrame:
    return read_table_or_empty(spark, f"{topic_path}/messages", POLL_MESSAGE_SCHEMA).select(*POLL_MESSAGE_SCHEMA.names)


# --------------------------------------------------------------- limit alerts

ALERT_SCHEMA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("session_date", DateType()),
        StructField("time", TimestampNTZType()),
        StructField("price", DoubleType()),
        StructField("last_close", DoubleType()),
        StructField("move_pct", DoubleType()),
    ]
)


def last_closes(bars: DataFrame) -> DataFrame:
    """ticker, last_close, and the dates it is the last close for: after ``time``, up to ``until`` (NULL: no later bar).

    A date without one finite close above 0 has a NULL last_close.
    """
    days = screen_ops.collapse_bars(bars.where(F.col("time").isNotNull()))
    close = F.when(~F.col("close_conflict") & is_sound_price("close"), F.col("close"))
    return days.select("ticker", "time", F.lead("time").over(Window.partitionBy("ticker").orderBy("time")).alias("until"), close.alias("last_close"))


def live_limit_alerts(trades: DataFrame, closes: DataFrame, table: str, checkpoint: str, limit_pct: float = 10.0) -> None:
    """Publish one alert per ticker and session: its first trade to arrive that is ``limit_pct`` percent or more away from the last close.

    ``closes`` comes from ``last_closes``; a batch reads only the closes that count on its own days. Trades received on another day than
    they were made, or without a finite price, raise no alert. Trades must come in the order they were received. A replayed batch replaces its own alerts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        finite = F.abs("price") < F.lit(float("inf"))
        live = batch.where(finite & (trade_date("received_at") == trade_date("ts"))).withColumn("session_date", trade_date("ts"))
        days = sorted(r[0] for r in live.select("session_date").distinct().collect())
        if not days:
            return
        counts = F.filter(F.array(*map(F.lit, days)), lambda d: (d > F.col("time")) & (F.col("until").isNull() | (d <= F.col("until"))))
        due = closes.where((F.col("time") < F.lit(days[-1])) & (F.col("until").isNull() | (F.col("until") >= F.lit(days[0]))) & F.col("last_close").isNotNull())
        closing = due.select("ticker", "last_close", F.explode(counts).alias("session_date"))
        moved = live.join(closing.hint("shuffle_hash"), ["ticker", "session_date"])  # trades stream past the closes, unsorted
        broken = moved.withColumn("move_pct", pct_move("price", "last_close")).where(F.abs("move_pct") >= F.lit(float(limit_pct)))
        first = broken.groupBy("ticker", "session_date").agg(
            F.min(F.struct("received_at", "trade_id", F.col("ts").alias("time"), "price", "last_close", "move_pct")).alias("a")
        )
        sent = read_log(batch.sparkSession, table, ALERT_SCHEMA).where(F.col("batch_id") < batch_id)
        new = first.join(sent, ["ticker", "session_date"], "left_anti").select("ticker", "session_date", "a.*").select(*ALERT_SCHEMA.names)
        new.hint("rebalance").write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    run_available(trades.writeStream.foreachBatch(write), checkpoint)


def alert_table(spark: SparkSession, table: str) -> DataFrame:
    return read_log(spark, table, ALERT_SCHEMA).select(*ALERT_SCHEMA.names)
