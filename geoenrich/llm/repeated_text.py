"""Byte strings that occur earlier in the corpus, found with suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier, in a
document with a smaller identifier or further up in the same one.

One suffix array over a large corpus can't be built in one place, so the corpus is first
divided such that equal strings always meet.  Of the short hashes inside a string of
``LENGTH`` bytes the smallest is its anchor.  Neighbouring strings mostly have the same
anchor, so a text falls into stretches of consecutive starts with a common anchor, about one
for every 35 bytes, and equal strings lie in stretches with equal anchors.  Anchors that
occur once are out; the stretches of the others are sorted anchor by anchor, in blocks of
bounded size, and neighbours in suffix order that share ``LENGTH`` bytes are repeats.

* A stretch that occurs several times in the same form is sorted once, for its first place;
  at the later places all its strings are repeats of that one.  An anchor with one form only
  needs no sorting, unless the form repeats itself.
* In a run of one character or of one phrase the anchor moves along without changing.  Such a
  run is cut into stretches of ``LONGEST`` starts, which mostly have the same form, so that
  its contents don't grow beyond its own size by much.
* An anchor with very many different stretches is divided over several blocks.  The strings
  of these blocks are compared once more across blocks, by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.checkpoints import settle
from geoenrich.llm.suffixes import equal_windows
from geoenrich.llm.words import BYTE_VALUES, range_hash, running_hash, slices, text_bytes

LENGTH = 100
#: Bytes that the hashes within a string cover.
GRAM = 32
#: Starts in a stretch at most.
LONGEST = 1_000
#: Stretches of one anchor that are sorted together, and bytes of a block, about.
STRETCHES = 1_000
BLOCK_BYTES = 200_000

_OFFSET_BITS = 24


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, the smallest of the ``width`` values from there on."""
    padded = np.full(-(-len(values) // width) * width + width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(to_end[:len(values)], from_start[width - 1:width - 1 + len(values)])


def _stretches(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Per stretch: the text's row, its first start, how many starts it has, its anchor, and
    whether the anchor stands at several places in it."""
    data, offsets = text_bytes(column)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    starts = np.flatnonzero(left >= LENGTH)
    if not len(starts):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    grams = np.arange(len(data) - GRAM + 1)
    hashes = range_hash(running_hash(BYTE_VALUES[data]), grams, grams + GRAM, spread=False)
    # The position takes the low bits, so that the smallest value also says where it is.
    mask = np.uint64((1 << _OFFSET_BITS) - 1)
    ranked = (hashes & ~mask) | (grams.astype(np.uint64) & mask)
    smallest = _smallest_ahead(ranked, LENGTH - GRAM + 1)[starts]
    anchor = starts + ((smallest - starts.astype(np.uint64)) & mask).astype(np.int64)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))[starts]
    values = hashes[anchor]
    alike = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]) | (row[1:] != row[:-1])]))
    inside = np.arange(len(starts)) - np.repeat(alike, np.diff(np.append(alike, len(starts))))
    first = np.flatnonzero(inside % LONGEST == 0)
    last = np.append(first[1:], len(starts)) - 1
    return row[first], (starts - offsets[row])[first], last - first + 1, values[first].view(np.int64), anchor[first] != anchor[last]


def stretches(documents: DataFrame) -> DataFrame:
    """``doc_id, start, starts, anchor, moves`` of every stretch of every whole text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            row, start, starts, anchor, moves = _stretches(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(starts.astype(np.int32)), pa.array(anchor),
                 pa.array(moves.astype(bool))], ["doc_id", "start", "starts", "anchor", "moves"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, start long, starts int, anchor long, moves boolean")


def _sort_block(rows: list[dict]) -> pa.RecordBatch:
    """The repeated starts among some stretches with their contents, by suffix order.

    Strings of a divided anchor are returned one by one with their hash, repeated or not,
    since they have yet to be compared with other blocks.
    """
    doc_ids = [row["doc_id"] for row in rows]
    first, counts = np.array([row["start"] for row in rows]), np.array([row["starts"] for row in rows])
    text = b"\0".join(row["content"] for row in rows)
    places = np.concatenate([[0], np.cumsum([len(row["content"]) + 1 for row in rows])])[:-1]
    stretch = np.repeat(np.arange(len(rows)), counts)
    inside = np.arange(len(stretch)) - np.repeat(np.cumsum(counts) - counts, counts)
    at, start = places[stretch] + inside, first[stretch] + inside

    order, again = equal_windows(text, at, LENGTH, 2 * LENGTH)
    order, classes = np.searchsorted(at, order), np.flatnonzero(~again)
    rank = np.unique(np.array(doc_ids), return_inverse=True)[1]
    by_age = np.empty(len(at), dtype=np.int64)
    by_age[np.lexsort((start, rank[stretch]))] = np.arange(len(at))
    oldest = np.minimum.reduceat(by_age[order], classes)
    repeated = np.zeros(len(at), dtype=bool)
    repeated[order] = by_age[order] > np.repeat(oldest, np.diff(np.append(classes, len(order))))

    divided = np.array([row["parts"] > 1 for row in rows])[stretch]
    found = np.flatnonzero(repeated & ~divided)
    new = np.ones(len(found), dtype=bool)                             # runs of neighbouring starts make one row
    new[1:] = (np.diff(found) > 1) | (np.diff(stretch[found]) > 0)
    runs, alone = found[new], np.flatnonzero(divided)
    lengths = np.diff(np.append(np.flatnonzero(new), len(found)))
    hashes = range_hash(running_hash(BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)]), at[alone], at[alone] + LENGTH)
    chosen = np.concatenate([runs, alone])
    return pa.RecordBatch.from_arrays([
        pa.array(doc_ids).take(pa.array(stretch[chosen])),
        pa.array(start[chosen], pa.int64()), pa.array(np.concatenate([lengths, np.ones(len(alone))]).astype(np.int32)),
        pa.array([None] * len(runs) + hashes.view(np.int64).tolist(), pa.int64())], ["doc_id", "start", "starts", "string"])


def _sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather rows to blocks that end with an anchor's part; rows arrive in that order."""
    block, size, last = [], 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if size >= BLOCK_BYTES and (row["anchor"], row["part"]) != last:
                yield _sort_block(block)
                block, size = [], 0
            block.append(row)
            size, last = size + len(row["content"]), (row["anchor"], row["part"])
    if block:
        yield _sort_block(block)


def _cut(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` without the strings at ``repeats`` (a list of
    first starts and numbers of starts)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for text, repeats in zip(part.column("text").to_pylist(), part.column("repeats")):
                data, removed = np.frombuffer(text.encode(), dtype=np.uint8), np.zeros(len(text.encode()) + 1, dtype=np.int64)
                start, starts = (np.asarray(repeats.values.field(i)).astype(np.int64) for i in (0, 1))
                np.add.at(removed, start, 1)
                np.add.at(removed, start + starts - 1 + LENGTH, -1)
                gone = np.cumsum(removed)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "repeats").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    ``n_spans`` counts the removed runs and ``kept`` holds the bytes that stay.  Strings are
    judged on the input and never cross documents.  Null counts as empty, a row without
    ``doc_id`` is left whole, and rows that share one count as one document.  An empty table
    gives an empty result.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stretches(documents.where("doc_id IS NOT NULL"))
    # Small and written first, so that the joins below can split very common anchors.
    shared = settle(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("_places"), F.max("moves").alias("moves")).where(
        "_places > 1 OR moves").select("anchor", "moves"))
    near = found.drop("moves").join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "starts", "anchor", "moves")).alias("stretches"))
    candidates = settle(documents.join(near, "doc_id"))

    data = F.encode("text", "UTF-8")
    pieces = candidates.select("doc_id", data.alias("data"), F.explode("stretches").alias("s")).select(
        "doc_id", "s.*", F.substring("data", F.col("s.start").cast("int") + 1, F.col("s.starts") + (LENGTH - 1)).alias("content"))
    pieces = pieces.withColumn("form", F.xxhash64("content"))
    forms = settle(pieces.groupBy("anchor", "form").agg(
        F.min(F.struct("doc_id", "start", "starts", "content", "moves")).alias("first")).select("anchor", "form", "first.*"))
    later = pieces.select("anchor", "form", "doc_id", "start", "starts").join(
        forms.select("anchor", "form", F.col("doc_id").alias("_doc_id"), F.col("start").alias("_start")), ["anchor", "form"]).where(
        "doc_id != _doc_id OR start != _start").select("doc_id", "start", "starts")

    # Strings around one place of an anchor differ from one another, so a single form of that kind has none to compare.
    parts = settle(forms.groupBy("anchor").agg(F.count(F.lit(1)).alias("_forms"), F.max("moves").alias("_moves")).where(
        "_forms > 1 OR _moves").select(
        "anchor", F.ceil(F.col("_forms") / STRETCHES).cast("int").alias("parts")))
    kind = documents.schema["doc_id"].dataType.simpleString()
    sorted_out = settle(forms.join(parts, "anchor").withColumn("part", F.pmod("form", "parts").cast("int")).repartition(
        "anchor", "part").sortWithinPartitions("anchor", "part").select(
        "doc_id", "start", "starts", "content", "anchor", "part", "parts").mapInArrow(
        _sort_blocks, f"doc_id {kind}, start long, starts int, string long"))
    divided = sorted_out.where("string IS NOT NULL")
    oldest = divided.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("_oldest"))
    across = divided.join(oldest, "string").where(F.struct("doc_id", "start") > F.col("_oldest")).select("doc_id", "start", "starts")

    repeats = settle(sorted_out.where("string IS NULL").select("doc_id", "start", "starts").union(later).union(across).groupBy(
        "doc_id").agg(F.collect_list(F.struct("start", "starts")).alias("repeats")))
    changed = _cut(candidates.select("doc_id", "text").join(repeats, "doc_id"))
    whole = documents.select("doc_id", F.octet_length(data).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                             F.lit(0).cast("long").alias("n_spans"), F.sha2(data, 256).alias("kept_sha256"), data.alias("kept"))
    return changed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "kept").union(
        whole.join(repeats.select("doc_id"), "doc_id", "left_anti"))
