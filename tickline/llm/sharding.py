"""A reproducible shuffle of a whole corpus into shards.

Rows get consecutive numbers in key order. A Feistel network, a keyed one-to-one
mapping, permutes these numbers; results beyond the last row walk on along their
cycle until they fall inside. Place ``p`` of the shuffle is slot ``p // shards`` of
shard ``p % shards``, so any worker can compute where a row goes from its number
alone, and shard sizes differ by at most one row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.rows import free_name
from tickline.sources.tables import fresh_location, read_table

_ROUND_KEYS = 6


def permuted(numbers: np.ndarray, total: int, seed: int = 17) -> np.ndarray:
    """Places of row numbers 0..total-1 in the shuffle; a one-to-one mapping onto the same range."""
    bits = max(2, int(total - 1).bit_length())
    low = np.uint64(bits // 2)
    high = np.uint64(bits) - low
    low_mask, high_mask = (np.uint64((1 << int(b)) - 1) for b in (low, high))
    keys = np.random.default_rng(seed).integers(1, 2**63, _ROUND_KEYS, np.uint64) | np.uint64(1)

    def scrambled(half: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (half + key) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> low, x & low_mask
        for k in range(0, _ROUND_KEYS, 2):
            left = left ^ (scrambled(right, keys[k]) & high_mask)
            right = right ^ (scrambled(left, keys[k + 1]) & low_mask)
        return (left << low) | right

    place = once(numbers.astype(np.uint64))
    while (out := np.flatnonzero(place >= total)).size:
        place[out] = once(place[out])
    return place.astype(np.int64)


def numbered(rows: DataFrame, key: str, number: str) -> DataFrame:
    """Add consecutive numbers from 0 in the order of ``key``; ties are numbered in any fixed order.

    The rows are range-partitioned, sorted and written once, so that a lost executor
    cannot change a number after it was used. Only one count per partition is combined.
    """
    spark = rows.sparkSession
    path = fresh_location(spark, "numbered-rows")
    part, place = f"{number}_part", f"{number}_place"
    ranged = rows.repartitionByRange(F.col(key)).sortWithinPartitions(key)
    spread = F.monotonically_increasing_id()
    ranged.withColumn(place, spread).write.parquet(path)
    kept = spark.read.parquet(path).withColumn(part, F.shiftright(place, 33))
    counts = kept.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    before = counts.select(
        part, (F.sum("n").over(Window.orderBy(part)) - F.col("n")).alias("rows_before")
    )
    offset = F.col("rows_before") + F.col(place).bitwiseAND((1 << 33) - 1)
    return kept.join(F.broadcast(before), part).withColumn(number, offset).drop(part, place, "rows_before")


def shuffle_into_shards(rows: DataFrame, key: str, shards: int = 8, seed: int = 17) -> DataFrame:
    """Add ``shard`` and ``slot``: a seeded uniform shuffle with shard sizes at most one apart.

    Slots are gapless from 0 in every shard. Null keys come first; repeated keys and
    rows get places of their own. An empty table gives an empty result. Existing
    columns named ``shard``, ``slot`` or ``row_number`` are replaced.
    """
    rows = rows.drop("shard", "slot", "row_number")
    counted = numbered(rows, key, "row_number")
    total = counted.count()

    place = free_name(counted, "place")

    @F.pandas_udf("long")
    def shuffled(number: pd.Series) -> pd.Series:
        return pd.Series(permuted(number.to_numpy(), total, seed))

    return (
        counted.withColumn(place, shuffled("row_number"))
        .withColumn("shard", F.pmod(place, F.lit(shards)).cast("int"))
        .withColumn("slot", F.floor(F.col(place) / shards).cast("long"))
        .drop(place, "row_number")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards of equal row counts.

    Returns doc_id, size (UTF-8 bytes plus one), text_crc32, law, shard, slot and
    grown_shard, which is null because a change of the shard count moves rows freely.
    Only the size and checksum of a text travel, never the text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
