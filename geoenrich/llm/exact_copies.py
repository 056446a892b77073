"""Exact duplicates by sorting the contents.

Texts count as equal when they are identical after removing white space (space, tab, line
feed, vertical tab, form feed, carriage return).  The normalised texts are range-partitioned
at sampled splitters and sorted inside each partition, which puts equal texts next to each
other; a window then compares whole neighbouring texts.

A splitter is a short beginning of the text, a hash of all of it and a shard, so what the
driver samples stays small however long the texts are, and texts with a common beginning still
part.  Copies of a text are all in one shard, next to each other, unless there are more than
``SHARD_COPIES``: the hashes are counted first, and a text repeated on a large share of all rows
gets as many shards as it needs.  Each shard yields one small row per distinct text; those rows
are merged by the text's SHA-256 and joined back to the documents.

Everything is built-in SQL functions: no text passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoenrich.llm.checkpoints import settle

#: Copies of one text that are compared in one place.
SHARD_COPIES = 10_000
#: Characters of a text's beginning that take part in the splitters.
SPLITTER_CHARS = 16


def without_space(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def mark_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most characters in its original form stays, then the
    smallest ``doc_id``.  Null, empty and blank texts are equal to each other.  An empty
    table gives an empty result; a repeated row counts as another copy with the same
    identifier, and every copy of the identifier that stays is marked as kept.
    """
    content = documents.select(
        F.col(doc_id).alias("doc_id"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("_chars"),
        without_space(F.col(text)).alias("_content"))
    place = ["_start", "_hash", "_shard"]
    hashed = content.withColumn("_hash", F.xxhash64("_content"))
    # At most one row for every SHARD_COPIES documents, so the table stays small.
    crowded = hashed.groupBy("_hash").agg(F.ceil(F.count(F.lit(1)) / SHARD_COPIES).alias("_shards")).where("_shards > 1")
    shard = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("_shards")), F.lit(0)).cast("int")
    placed = hashed.join(F.broadcast(crowded), "_hash", "left").select(
        "doc_id", "_chars", "_content", F.substring("_content", 1, SPLITTER_CHARS).alias("_start"), "_hash",
        shard.alias("_shard")).repartitionByRange(*place)
    equal = Window.partitionBy(*place, "_content")
    best_first = equal.orderBy(F.desc("_chars"), "doc_id")
    members = settle(placed.select(
        "doc_id", "_chars", "_shard", F.row_number().over(best_first).alias("_rank"),
        F.count(F.lit(1)).over(equal).alias("_copies"), F.sha2(F.encode("_content", "UTF-8"), 256).alias("text_sha256")))

    heads = members.where("_rank = 1").select("text_sha256", "_shard", "doc_id", "_chars", "_copies")
    groups = heads.groupBy("text_sha256").agg(
        F.min(F.struct(-F.col("_chars"), F.col("doc_id")))["doc_id"].alias("keep_id"),
        F.sum("_copies").alias("group_size"))
    # Joined per shard, so that no key has more than its share of a much repeated text.
    answers = heads.select("text_sha256", "_shard").join(groups, "text_sha256")
    return members.join(answers, ["text_sha256", "_shard"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; identifiers must be unique."""
    kept = mark_copies(documents, doc_id, text).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return documents.join(kept, documents[doc_id].eqNullSafe(kept["_kept_id"]), "left_semi")
