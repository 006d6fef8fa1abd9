"""From raw documents to token ids, in stages that each read what the one before wrote.

Documents that the quality rules reject go, one document of every group of
near-duplicates stays, documents with benchmark passages go, the sources are
mixed to their target weights, and the mix is written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.llm import decontamination, mixing, quality, simhash
from martwright.llm.common import read_back, read_table
from martwright.llm.queries import encoded


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source to its target weight and shuffle."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids and report where each document's lie."""
    return encoded(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark),
    ("source mix", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = read_back(stage(spark, docs, sf_dir), "corpus")
    return docs
