"""Ready-made runs of the corpus operators over a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm import (
    compression_quality, exact_copies, inner_products, middle, mixing, near_copies, packing, passages, quality_rules, repeated_text,
    sharding, source_licences, spelling)
from geoenrich.sources.tables import read_table

SHARD_COUNT = 16
#: Weights that the sources get in turn.
SOURCE_WEIGHTS = (5, 2, 1)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another one, white space aside, and which one stays."""
    return exact_copies.mark_copies(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot among 16 shards, and its shard once there are 17."""
    tree = sharding.even_tree(SHARD_COUNT)
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), tree, sharding.add_shard(tree, SHARD_COUNT))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def licences_of_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source file's licences, by its own tags or the licence files of the nearest directory above."""
    return source_licences.licences_by_path(read_table(spark, data_dir, "source_files"), read_table(spark, data_dir, "licence_texts"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document goes into a mix whose sources weigh 5, 2 and 1 in turn."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "score")


def text_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by compression; a fifth of all documents is held out,
    so that its labels can tell how good the scores are."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = compression_quality.score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), learnable=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary_ranks())


def vocabulary_ranks(folder: str | None = None) -> bytes:
    """The byte-level vocabulary with 50,256 entries, by default from ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of another one, and which one of each group stays."""
    return near_copies.mark_near_copies(read_table(spark, data_dir, "documents"), percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 50 words that an earlier one has."""
    return passages.remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept_text")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document lie in strings of 100 bytes that occur earlier."""
    return repeated_text.remove_repeated_text(read_table(spark, data_dir, "documents")).drop("kept")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word that occurs twice, its words one edit away and its usual spelling.  In a share
    of the words a letter is deleted first, so that there are misspellings to find."""
    words = spelling.count_words(read_table(spark, data_dir, "documents"), misspell=31)
    return spelling.group_variants(words.where(F.col("n") >= spelling.LEAST_COUNT)).select(
        "word", "form", "root", "n", "n_near", "form_n")


def middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with checksums of the example and of the
    text restored from it."""
    examples = middle.fill_in_middle(read_table(spark, data_dir, "documents")).withColumn("output_sha256", F.sha2("output", 256))
    return middle.restore_texts(examples).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return inner_products.search_top(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
