"""Passages that an earlier document also has, found through difference-cover anchors.

A passage counts as repeated from ``WINDOW`` words on.  Hashing every window of every text
would multiply the corpus, so only short windows at some positions are hashed at first:
those whose position modulo ``PERIOD`` is in ``COVER``.  The differences of the cover's
members are all the numbers below the period, so wherever a passage starts in two texts,
within the next ``PERIOD`` words there is a place that is a cover position in both, and the
short window there lies inside the passage.

Documents that share an anchor with another one are then looked at in full around these
anchors: every window of ``WINDOW`` words there is hashed, and those that start in a
document with a smaller identifier too are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.checkpoints import settle
from geoenrich.llm.words import Words, find_words, range_hash, running_hash, slices

WINDOW = 50
PERIOD = 31
#: Every difference modulo 31 occurs between two of these.
COVER = (0, 1, 3, 8, 12, 18)
ANCHOR = WINDOW - PERIOD + 1


def _positions(words: Words) -> np.ndarray:
    """Each word's position in its own text."""
    return np.arange(len(words.start)) - np.repeat(words.first[:-1], words.counts)


def anchors(documents: DataFrame) -> DataFrame:
    """``doc_id, position, anchor``: hashes of ``ANCHOR`` words at the cover positions."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = find_words(part.column("text"))
            position, left = _positions(words), np.repeat(words.first[1:], words.counts) - np.arange(len(words.start))
            at = np.flatnonzero(np.isin(position % PERIOD, COVER) & (left >= ANCHOR))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(words.document()[at])), pa.array(position[at].astype(np.int32)),
                pa.array(range_hash(running_hash(words.hashes()), at, at + ANCHOR).view(np.int64))],
                ["doc_id", "position", "anchor"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, position int, anchor long")


def _windows_near(candidates: DataFrame) -> DataFrame:
    """``doc_id, start, passage``: hashes of all windows that hold one of the text's ``positions``' anchors."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = find_words(part.column("text"))
            near = np.zeros(len(words.start) + 1, dtype=np.int64)         # +1 where a run of starts begins, -1 after it
            anchored = part.column("positions")
            at = np.asarray(anchored.flatten()) + np.repeat(words.first[:-1], np.asarray(anchored.value_lengths()))
            first = np.repeat(words.first[:-1], np.asarray(anchored.value_lengths()))
            np.add.at(near, np.maximum(at - (WINDOW - ANCHOR), first), 1)
            np.add.at(near, at + 1, -1)
            left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.start))
            start = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (left >= WINDOW))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(words.document()[start])), pa.array(_positions(words)[start].astype(np.int32)),
                pa.array(range_hash(running_hash(words.hashes()), start, start + WINDOW).view(np.int64))],
                ["doc_id", "start", "passage"])

    kind = candidates.schema["doc_id"].dataType.simpleString()
    return candidates.mapInArrow(find, f"doc_id {kind}, start int, passage long")


def _cut(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` without the windows at ``starts`` (null: none)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text, starts in zip(part.column("text").to_pylist(), part.column("starts")):
                words = (text or "").encode().split()                     # the same words: ASCII white space parts them
                count = len(words)
                if starts.is_valid:
                    removed = np.zeros(count + 1, dtype=np.int64)
                    np.add.at(removed, np.asarray(starts.values), 1)
                    np.add.at(removed, np.asarray(starts.values) + WINDOW, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(removed)[:-1] == 0)]
                kept = b" ".join(words)
                rows.append((count, count - len(words), hashlib.sha256(kept).hexdigest(), kept.decode()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "starts").mapInArrow(
        cut, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string, kept_text string")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_sha256, kept_text``.

    Words go that lie in a window of ``WINDOW`` words which also starts in a document with a
    smaller ``doc_id``; the kept words are joined by one space.  Windows are judged on the
    input.  Null counts as empty, a row without ``doc_id`` is left whole, and rows that share
    one count as one document.  An empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    found = anchors(documents.where("doc_id IS NOT NULL"))
    # Small and written first, so that the joins below can split very common anchors and passages.
    shared = settle(found.groupBy("anchor").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where(
        "_first < _last").select("anchor"))
    positions = found.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("position").alias("positions"))
    candidates = settle(documents.join(positions, "doc_id"))

    windows = _windows_near(candidates)
    earliest = settle(windows.groupBy("passage").agg(
        F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last").select("passage", "_first"))
    repeated = settle(windows.join(earliest, "passage").where("doc_id > _first").groupBy("doc_id").agg(
        F.collect_list("start").alias("starts")))
    changed = _cut(candidates.join(repeated, "doc_id"))
    untouched = _cut(documents.withColumn("starts", F.lit(None).cast("array<int>")))
    return changed.union(untouched.join(repeated.select("doc_id"), "doc_id", "left_anti"))
