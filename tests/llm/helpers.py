"""Small document tables with the awkward cases every corpus operator must take."""

import tracemalloc

import numpy as np
import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    """One document per text, numbered from ``first``; a text may be None."""
    rows = [(first + i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def save_tables(folder, **tables):
    """Write each frame where a query expects its table, and return the folder."""
    for name, frame in tables.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


class Scanned:
    """Stands in for a documents frame and hands back the function that would run in its tasks."""

    def __init__(self, schema):
        self.schema = schema

    def select(self, *columns):
        return self

    def mapInArrow(self, scan, schema):
        return scan


def peak_mb(scan):
    """Most memory that a task's function holds at once while it takes one batch of 4 MB of made-up text."""
    words = np.array([f"w{i:04}" for i in range(10_000)])[np.random.default_rng(5).integers(0, 10_000, (400, 1_700))]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(400), "text": [" ".join(row) for row in words], "row": range(400)})
    tracemalloc.start()
    try:
        for _ in scan(iter([batch])):
            pass
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
