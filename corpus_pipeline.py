"""The corpus pipeline: from raw documents to token files.

Each stage takes the documents its predecessor kept and returns those it keeps; the
last returns what the token files hold.  Stages hand over through Parquet files in
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.llm import decontamination, mixing, near_copies, tokens, toxicity
from sightline.llm.store import saved


def without_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Toxic documents go."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{path}/labels.parquet"))


def without_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles stays."""
    return near_copies.drop_near_copies(docs, width=5, similarity=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{path}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Each document comes as often as the mix of sources takes it."""
    return mixing.mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Token files of the mix, with one row per document read back from them."""
    return tokens.encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near-copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("token files", token_files),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, path)
        if number < len(STAGES) - 1:
            docs = saved(docs, "stage")
    return docs
