"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give ``ratio`` times its size gives every document ``ratio`` copies on
average: a whole number for certain and one more with the fractional part as probability.
Rounding each document by itself would scatter the total; pivotal rounding pairs two
fractional documents instead and moves probability between them, at random and without
changing the words expected from the pair, until one of them is whole.  The other one meets
the next document.  Every block of documents leaves at most one fractional document, and
these residuals meet in further rounds, a thousand blocks at a time, until one per source is
left to be drawn.  A source's total so differs from its target by less than one document.

All random draws are hashes of identifiers, so a rerun takes the same documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.operators.ordering import join_on_keys, ordered_row_number
from geoenrich.session import checkpoint_root

#: Documents that one task rounds together, about.
BLOCK_ROWS = 2_000
#: Blocks whose residuals meet in the next round.
FAN_IN = 1_000
#: No source gives more than this many times its size.
MAX_REPEATS = 3
#: A part this near to 0 or 1 is whole, whatever floating point left of it.
WHOLE = 1e-9

WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight``: the given weights in turn over the sources by code point, null last."""
    numbered = ordered_row_number(sources, [F.col("source").asc_nulls_last()], name="_position")
    position = F.pmod(F.col("_position") - 1, F.lit(len(weights))).cast("int")
    return numbered.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[position]).drop("_position")


def share_targets(sources: DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``: words each source should give, in total as many as there are.

    Targets follow ``weight`` and stop at ``max_repeats`` times the source's size; what is
    beyond goes to the others by weight until no target is above.  Words per unit of weight
    only rise from round to round, so each round stops some more sources or is the last.
    """
    sources = sources.withColumn("_most", F.col("source_size") * F.lit(float(max_repeats))).checkpoint()
    level, stopped = 0.0, -1
    while True:
        full = F.col("_most") <= F.col("weight") * F.lit(level)
        now = sources.agg(F.sum("source_size").alias("total"), F.sum(full.cast("long")).alias("full"),
                          F.sum(F.when(full, F.col("_most"))).alias("given"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not now["weight"] or now["full"] == stopped:
            break
        level, stopped = (now["total"] - (now["given"] or 0.0)) / now["weight"], now["full"]
    return sources.withColumn("target", F.least("_most", F.col("weight") * F.lit(level))).drop("_most")


def _settle(last: bool, rows: pd.DataFrame) -> pd.DataFrame:
    """Round a block: at most one document keeps a fractional part, none if ``last``."""
    rows = rows.sort_values(["draw", "doc_id", "size"], kind="stable").reset_index(drop=True)
    size, part, copies = (rows[c].tolist() for c in ("size", "part", "copies"))
    random = np.random.default_rng([rows["draw"].iloc[0] & (2**63 - 1), len(rows)]).random(len(rows) + 1)
    held = None
    for i in np.flatnonzero(rows["part"].to_numpy() > 0).tolist():
        if held is not None:
            up = min((1 - part[held]) * size[held], part[i] * size[i])      # words the held one can gain
            down = min(part[held] * size[held], (1 - part[i]) * size[i])    # and lose
            words = up if random[i] * (up + down) < down else -down
            part[held] += words / size[held]
            part[i] -= words / size[i]
        for j in {held, i} - {None}:
            if min(part[j], 1 - part[j]) < WHOLE:
                copies[j] += round(part[j])
                part[j] = 0.0
        held = next((j for j in (held, i) if j is not None and part[j] > 0), None)
    if last and held is not None:
        copies[held] += int(random[-1] < part[held])
        part[held] = 0.0
    return rows.assign(part=part, copies=copies)


def _rounder(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        return _settle(last, rows)
    return settle


def mix_sources(documents: DataFrame, weights: Sequence[float] | DataFrame, max_repeats: float = MAX_REPEATS,
                doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``weights`` are given to the sources in turn, or a table ``source, weight`` names them
    (a source without a weight gives nothing).  ``size`` counts words and is 0 for null
    texts; ``taken`` is ``copies * size``.  Documents without words take no part in the
    rounding and get the whole part of their source's ratio.  An empty table gives an empty
    result; repeated rows are rounded as documents of their own.
    """
    checkpoint_root(documents.sparkSession)
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD))
    sizes = documents.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                             words.cast("long").alias("size")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_documents"))
    if isinstance(weights, DataFrame):
        weighted = join_on_keys(sources, weights.select("source", "weight"), ["source"], "left").fillna(0.0, ["weight"])
    else:
        weighted = cycled_weights(sources, weights)
    targets = share_targets(weighted, max_repeats).checkpoint()

    blocks = F.ceil(F.col("_documents") / F.lit(BLOCK_ROWS))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.xxhash64("doc_id", F.lit("mix"))
    open_rows = join_on_keys(sizes, targets, ["source"]).select(
        "doc_id", "source", "size", draw.alias("draw"), F.pmod(draw, blocks).alias("block"),
        F.floor(ratio).cast("long").alias("copies"),
        F.when(F.col("size") > 0, ratio - F.floor(ratio)).otherwise(0.0).alias("part"))
    left = targets.agg(F.max(blocks)).first()[0] or 1
    settled = []
    while True:
        last = left == 1
        rounded = open_rows.groupBy("source", "block").applyInPandas(_rounder(last), open_rows.schema).checkpoint()
        settled.append(rounded.where("part = 0"))
        if last:
            break
        open_rows = rounded.where("part > 0").withColumn("block", F.floor(F.col("block") / FAN_IN))
        left = -(-left // FAN_IN)
    copies = reduce(DataFrame.unionAll, settled).select("doc_id", "source", "size", "copies")
    return join_on_keys(copies, targets.select("source", "source_size", "target"), ["source"]).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(documents: DataFrame, weights: Sequence[float] | DataFrame, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns.

    Rows that share a ``doc_id`` are taken equally often.
    """
    copies = mix_sources(documents, weights, max_repeats).groupBy(F.col("doc_id").alias("_taken_id")).agg(
        F.max("copies").alias("copies")).where("copies > 0")
    taken = documents.join(copies, documents["doc_id"].eqNullSafe(copies["_taken_id"]))
    return taken.select(*[documents[c] for c in documents.columns],
                        F.explode(F.sequence(F.lit(1), copies["copies"].cast("int"))).alias("_copy")).drop("_copy")
