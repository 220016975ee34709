"""From raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before kept. Toxic documents go, then all but one
document of every near-duplicate group, then documents that repeat benchmark items. Personal
data is replaced in those left, which are then packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.llm.decontaminate import drop_contaminated
from tickline.llm.packing import pack_documents, tokenizer_file
from tickline.llm.privacy import redact
from tickline.llm.simhash import drop_near_duplicates
from tickline.llm.toxicity import drop_toxic
from tickline.sources.tables import fresh_location, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't read as toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group: three-word shingles, at most two bits apart."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which benchmark passages make up less than a twentieth of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    return redact(docs)


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("personal_data", without_personal_data),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_location(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
