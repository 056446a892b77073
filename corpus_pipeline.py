"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; the next one reads
what it wrote.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoenrich.llm import exact_copies, mixing, near_copies, packing, quality_rules
from geoenrich.llm.queries import SOURCE_WEIGHTS, vocabulary_ranks
from geoenrich.session import run_folder
from geoenrich.sources.tables import read_table

#: Documents that share this many hundredths of their shingles are near copies: training data
#: is hurt more by a copy that stays than by a document that goes.
NEAR_COPY_PERCENT = 80


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.drop_poor(docs, read_table(spark, data_dir, "labels"))


def copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents that are equal but for white space."""
    return exact_copies.drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs, NEAR_COPY_PERCENT)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks for."""
    return mixing.take_mix(docs, SOURCE_WEIGHTS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and give each its place in a sequence."""
    return packing.pack_documents(docs, vocabulary_ranks())


STAGES = [("quality", quality), ("exact-copies", copies), ("near-copies", near_duplicates), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` and return the packed pieces."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
