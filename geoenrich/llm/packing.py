"""Packing tokenised documents into as few training sequences as possible.

Each document becomes its token ids and an end mark; only documents longer than a sequence
are cut.  What goes where follows a plan made from the number of pieces of each length (see
``packing_plan``), which stays small for any corpus: the plan says that pieces 100 to 199
of one length group go to sequences 7,000 to 7,099, and every piece finds its place by its
number within its group.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoenrich.llm.numbering import number_within
from geoenrich.llm.packing_plan import configure, fit_small, group_lengths
from geoenrich.llm.tokens import TokenEncoder
from geoenrich.llm.words import slices
from geoenrich.session import checkpoint_root

CAPACITY = 1024
END_ID = 2
#: Lengths that the large pieces are rounded up to, at most about.
SIZE_GROUPS = 512
#: Pieces up to this share of a sequence are small: they fill what the large ones leave.
SMALL_SHARE = 0.2


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document's ids, cut to ``capacity``.

    The first piece of a longer document takes what the full ones leave.  Null counts as
    empty, and an empty text is the end mark alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(ranks)
        for part in slices(batches):
            rows = []
            for row, text in enumerate(part.column("text")):
                ids = np.append(encoder.encode(text.as_py() or ""), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(row, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            row, piece, start, length, crc = np.array(rows, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)),
                 *map(pa.array, (start, length, crc))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def _table(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A part of the plan, for all tasks: its size depends on the capacity alone."""
    return F.broadcast(spark.createDataFrame(rows, schema))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` and should be checkpointed.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    small = {length: n for length, n in counts.items() if length <= SMALL_SHARE * capacity}
    large = {length: n for length, n in counts.items() if length not in small}

    group_of, supply = group_lengths(large, SIZE_GROUPS), defaultdict(int)
    for length, n in large.items():
        supply[group_of[length]] += n
    configurations, used, places = configure(supply, capacity), defaultdict(int), []
    for c in configurations:
        for group, each in c.sizes.items():
            places.append((group, used[group], used[group] + each * c.times, each, c.first_sequence))
            used[group] += each * c.times
    sequences = sum(c.times for c in configurations)

    order = ["doc_id", "piece", "length"]
    groups = _table(spark, sorted(group_of.items()), "length long, _group long")
    spots = _table(spark, places, "_group long, _first long, _end long, _each long, _sequence long")
    in_large = number_within(pieces.join(groups, "length").select(*pieces.columns, "_group"), ["_group"], order, "_number")
    placed = in_large.join(spots, "_group").where("_first <= _number AND _number < _end").select(
        *pieces.columns, (F.col("_sequence") + F.floor((F.col("_number") - F.col("_first")) / F.col("_each"))).alias("sequence_id"))
    if small:
        placed = placed.checkpoint()
        spaces = placed.groupBy("sequence_id").agg((F.lit(capacity) - F.sum("length")).alias("_space")).where(
            F.col("_space") >= min(small)).checkpoint()
        free = {r["_space"]: r["count"] for r in spaces.groupBy("_space").count().collect()}
        fits = _table(spark, [(p.length, p.first_piece, p.first_piece + p.count, p.space, p.first_sequence)
                              for p in fit_small(small, free, capacity)[0]],
                      "length long, _first long, _end long, _space long, _to long")
        in_small = number_within(pieces.where(F.col("length") <= max(small)), ["length"], order, "_number")
        chosen = in_small.join(fits, "length").where("_first <= _number AND _number < _end").select(
            *[in_small[c] for c in pieces.columns], "_space", (F.col("_to") + F.col("_number") - F.col("_first")).alias("_place"))
        known = number_within(spaces, ["_space"], ["sequence_id"], "_place")
        placed = placed.unionByName(chosen.join(known, ["_space", "_place"], "left").select(
            *pieces.columns, F.coalesce("sequence_id", F.col("_place") + sequences).alias("sequence_id")))
    before = Window.partitionBy("sequence_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def pack_documents(documents: DataFrame, ranks: bytes, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Every piece of every document is in one sequence and no sequence is above ``capacity``.
    An empty table gives an empty result; a repeated row is packed as often as it occurs.
    """
    checkpoint_root(documents.sparkSession)
    return pack_pieces(token_pieces(documents, ranks, capacity, end_id).checkpoint(), capacity)
