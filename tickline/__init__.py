"""tickline: equity market-data analytics on Spark.

Builds OHLCV bars from a tick feed, screens a market for steady, liquid risers,
reconciles vendor extracts and landed files, and keeps watchlist quotes and
chart series current, using DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
