"""Universe and watchlist files: symbols separated by any run of white space.

Symbols are kept exactly as written; ``abc`` and ``ABC`` are different symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.text import split_tokens


def symbol_tokens(symbol_lines: DataFrame) -> DataFrame:
    """Every token of every line with its list: ``(list_name, ticker)``, repeats kept."""
    return symbol_lines.select("list_name", F.explode(split_tokens("line")).alias("ticker"))


def read_symbol_lists(symbol_lines: DataFrame) -> DataFrame:
    """One row per distinct ``(list_name, ticker)`` of ``symbol_files``-shaped lines."""
    return symbol_tokens(symbol_lines).distinct()


def symbol_list(symbol_lines: DataFrame, list_name: str) -> DataFrame:
    """The distinct symbols of one list, as a ``ticker`` column."""
    return (
        symbol_lines.where(F.col("list_name") == F.lit(list_name))
        .select(F.explode(split_tokens("line")).alias("ticker"))
        .distinct()
    )


def read_symbols(spark: SparkSession, path: str, list_name: str = "universe") -> DataFrame:
    """Read symbol text files (any Hadoop path or glob) into ``(list_name, ticker)`` rows."""
    lines = spark.read.text(path).select(F.lit(list_name).alias("list_name"), F.col("value").alias("line"))
    return read_symbol_lists(lines)
