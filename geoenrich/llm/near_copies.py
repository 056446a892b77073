"""Near duplicates: MinHash candidates, sequential Bayesian pruning, exact confirmation.

Texts are sets of five-word shingles and count as near copies from a least Jaccard similarity
that the caller sets in hundredths.  Equal sets are merged first.  Signatures are cut into bands, and sets that agree in a
whole band are candidates.  Candidates are compared batch by batch: after each batch the
posterior of their similarity, from the matches so far, tells whether they can still be
similar enough; what remains is confirmed on the full sets.

Groups of near copies may be very large, so not every pair of a band's bucket is compared:

1. Each document is compared with the smallest document it shares a bucket with, and the
   confirmed links are joined to components.
2. A bucket whose members all are in one component needs nothing more.  In the others only
   documents outside the bucket's largest component are compared with the rest, in blocks
   of bounded size, and only across components.

A link that no pair was compared for therefore always lies inside one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.checkpoints import settle
from geoenrich.llm.components import connected_components
from geoenrich.llm.shingles import MinHash, shingle_sets, similar
from geoenrich.llm.words import mix, slices

#: Least similarity of near copies in hundredths, where the caller sets none.
LEAST_PERCENT = 85
#: Signature values in a band.
ROWS = 6
#: A pair at the least similarity shares no band with about this probability.
NO_BAND_PROBABILITY = 1e-5
#: Signature values compared before the posterior is looked at again.
BATCH = 24
#: Pairs are dropped once they are similar enough with less than this probability.
MISS_PROBABILITY = 1e-6
#: Members of a bucket that are compared in one go.
BLOCK = 500


def band_count(percent: int) -> int:
    """Bands that pairs at the least similarity need: 24 at 85 hundredths, 38 at 80."""
    alike = (percent / 100) ** ROWS
    return max(1, round(log(NO_BAND_PROBABILITY) / log(1 - alike))) if alike < 1 else 1


@cache
def least_matches(compared: int, percent: int = LEAST_PERCENT, miss: float = MISS_PROBABILITY) -> int:
    """Fewest matches among ``compared`` values that leave a pair a chance above ``miss``.

    With a uniform prior, the similarity after ``m`` matches exceeds ``t`` as likely as
    ``compared + 1`` trials with chance ``t`` succeed at most ``m`` times.
    """
    t, chance = percent / 100, 0.0
    for m in range(compared + 1):
        chance += comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if chance >= miss:
            return m
    return compared


def surviving_pairs(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of signatures ``left[a]`` and ``right[b]`` can still be similar enough."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for start in range(0, left.shape[1], BATCH):
        end = min(start + BATCH, left.shape[1])
        matches += (left[a[alive], start:end] == right[b[alive], start:end]).sum(axis=1)
        going = matches >= least_matches(end, percent)
        alive, matches = alive[going], matches[going]
    return alive


def _signatures(column: pd.Series | pa.Array) -> np.ndarray:
    values = np.frombuffer(b"".join(column), dtype=np.uint32)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def describe_sets(documents: DataFrame, bands: int) -> DataFrame:
    """``doc_id, n_shingles, set_sum, set_mix, bands, signature`` of every document.

    Equal sets have equal ``n_shingles, set_sum, set_mix``, a digest of 128 bits and a count.
    """
    minhash = MinHash(bands, ROWS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column("text"))
            signatures = [minhash.signature(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(mix(s)).astype(np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([None if s is None else minhash.band_keys(s) for s in signatures], pa.list_(pa.int64())),
                pa.array([None if s is None else s.tobytes() for s in signatures], pa.binary())],
                ["doc_id", "n_shingles", "set_sum", "set_mix", "bands", "signature"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, set_sum long, set_mix long, bands array<long>, signature binary")


def prune_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that their signatures don't rule out."""
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.arange(batch.num_rows)
            left, right = (_signatures(batch.column(c).to_pylist()) for c in ("sa", "sb"))
            yield batch.select(["a", "b"]).take(pa.array(surviving_pairs(left, right, rows, rows, percent)))

    named = lambda end: sets.select(F.col("doc_id").alias(end), F.col("signature").alias(f"s{end}"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "sa", "sb").mapInArrow(prune, pairs.schema)


def confirm_pairs(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "tb"):
            right, coded = shingle_sets(part.column("tb")), part.column("ta").dictionary_encode()
            left = shingle_sets(coded.dictionary)              # one document often stands in many pairs
            same = [similar(left[i], b, percent) for i, b in zip(coded.indices.to_pylist(), right)]
            yield part.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    named = lambda end: documents.select(F.col("doc_id").alias(end), F.col("text").alias(f"t{end}"))
    return pairs.join(named("b"), "b").join(named("a"), "a").select("a", "b", "ta", "tb").mapInArrow(confirm, pairs.schema)


def _full_sets(documents: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the full shingle sets as bytes."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [s.tobytes() for s in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(gather, f"doc_id {kind}, shingles binary")


def _first_links(cell: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Confirmed links between documents of a cell, none within what is connected already."""
    left, right = cell[cell["outside"]], cell[~cell["outside"]]
    links, joined = [], {}

    def find(component: int) -> int:
        while (above := joined.get(component, component)) != component:
            component = above
        return component

    a, b = np.nonzero(left["component"].to_numpy()[:, None] != right["component"].to_numpy())
    if len(a):
        ids, components, shingles = ([part[c].tolist() for part in (left, right)] for c in ("doc_id", "component", "shingles"))
        full = [[np.frombuffer(s, dtype=np.uint64) for s in side] for side in shingles]
        alive = surviving_pairs(_signatures(left["signature"]), _signatures(right["signature"]), a, b, percent)
        for i, j in zip(a[alive].tolist(), b[alive].tolist()):
            one, other = find(components[0][i]), find(components[1][j])
            if one != other and similar(full[0][i], full[1][j], percent):
                joined[max(one, other)] = min(one, other)
                links.append((ids[0][i], ids[1][j]))
    return pd.DataFrame(links, columns=["a", "b"])


def _links_across(members: DataFrame, sets: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` in open buckets that join different components.

    ``members`` has ``bucket, doc_id, component``.  Documents outside the bucket's largest
    component meet all members, cut into blocks on either side, with their full sets: pairs
    that survive the pruning but are no links never leave the task.
    """
    per_component = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("_n"))
    buckets = per_component.groupBy("bucket").agg(
        F.max(F.struct("_n", "component"))["component"].alias("_main"), F.sum("_n").alias("_members"),
        (F.sum("_n") - F.max("_n")).alias("_outside")).where("_outside > 0")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), blocks(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    placed = settle(members.join(buckets, "bucket"))
    wanted = documents.join(placed.select("doc_id").distinct(), "doc_id", "left_semi")
    full = settle(_full_sets(wanted).dropDuplicates(["doc_id"]).join(sets.select("doc_id", "signature"), "doc_id"))
    placed = placed.join(full, "doc_id")
    columns = ["bucket", "doc_id", "component", "signature", "shingles"]
    outside = placed.where("component != _main").select(*columns, F.lit(True).alias("outside"), own("_outside").alias("i"), every("_members").alias("j"))
    inside = placed.select(*columns, F.lit(False).alias("outside"), every("_outside").alias("i"), own("_members").alias("j"))

    kind = members.schema["doc_id"].dataType.simpleString()
    return outside.union(inside).groupBy("bucket", "i", "j").applyInPandas(
        lambda cell: _first_links(cell, percent), f"a {kind}, b {kind}")


def mark_near_copies(documents: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Near copies share at least ``percent`` hundredths of their shingles.
    ``component_id`` is the smallest ``doc_id`` that chains of near copies reach, and that
    document is kept.  Null texts and texts without words are linked with nothing.
    A row without ``doc_id`` has no component and is kept; a repeated row is marked like the
    first.  An empty table gives an empty result.
    """
    described = settle(describe_sets(documents, band_count(percent)))
    digest = ["n_shingles", "set_sum", "set_mix"]
    first = described.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
    known = settle(described.select("doc_id", *digest).join(first, digest, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("first_id", "doc_id")).alias("first_id")))
    distinct = known.where("doc_id = first_id AND n_shingles > 0").select("doc_id").distinct()
    sets = settle(described.join(distinct, "doc_id").select("doc_id", "bands", "signature").dropDuplicates(["doc_id"]))

    members = sets.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.min("doc_id").alias("leader"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("_who")).where("_n > 1")
    # Near copies often share many buckets; of those with the same members one is enough.
    buckets = buckets.groupBy("_n", "leader", "_who").agg(F.min("bucket").alias("bucket")).select("bucket", "leader")
    members = settle(members.join(buckets, "bucket"))

    by_leader = members.where("doc_id != leader").groupBy("doc_id").agg(F.min("leader").alias("a")).select(
        "a", F.col("doc_id").alias("b"))
    links = settle(confirm_pairs(settle(prune_pairs(by_leader, sets, percent)), documents, percent))
    joined = settle(connected_components(links))
    labelled = settle(members.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    more = settle(_links_across(labelled, sets, documents, percent))
    components = connected_components(joined.select("node", "component").union(more))
    return known.join(components.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_copies(documents: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Rows that share a ``doc_id`` stay or go together.
    """
    dropped = mark_near_copies(documents, percent).where("NOT kept").select(F.col("doc_id").alias("_dropped_id"))
    return documents.join(dropped, documents["doc_id"] == dropped["_dropped_id"], "left_anti")
