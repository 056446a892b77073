"""Exact search for the highest inner products.

No product of a query with a vector exceeds the product of their lengths (Cauchy-Schwarz), so
vectors are processed by falling length, and a query is done once its ten best scores exceed
what the next length allows.  Before that, most vectors are ruled out by a part of their
components: a rotation, taken from the singular value decomposition of a sample, puts most
of the length into the first ones, the product over these is a small matrix product, and the
lengths of what is left bound the rest.  Only pairs that could still be among the best are
multiplied in full, in whole numbers.

The vectors are sorted and stored once.  Queries come in blocks of bounded size, each of which
goes to all tasks: first to the longest vectors alone, whose scores then serve all other tasks
as limits from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geoenrich.llm.checkpoints import settle
from geoenrich.operators.ordering import ordered_row_number
from geoenrich.session import run_folder

#: Components count in steps of one 1024th.
SCALE = 1_024
TOP = 10
#: Vectors of a larger whole-number length have products that don't fit into 64 bits.
GREATEST_LENGTH = 2.0**31

#: Vectors from which the rotation is taken; it decides the speed, never the result.
SAMPLED_VECTORS = 10_000
#: Share of the squared length that the first components of rotated vectors hold.
HEAD_SHARE = 0.8
#: Most numbers in a block of queries.
QUERY_NUMBERS = 1 << 21
#: Vectors and queries multiplied at a time.
TILE = 2_048
#: Vectors are stored in this many ranges of length; the longest range is searched first.
RANGES = 64

_FOUND = "query_id long, rank int, vec_id long, score long"


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id, vector, length, width``: usable vectors in whole steps of one ``SCALE``-th."""
    steps = F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE))
    usable = ~F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    square = F.aggregate("_steps", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) > 0) & usable).select(F.col(vec_id).alias("vec_id"), steps.alias("_steps")).withColumn(
        "length", F.sqrt(square)).where(F.col("length") < GREATEST_LENGTH).select(
        "vec_id", F.transform("_steps", lambda x: x.try_cast("int")).alias("vector"), "length", F.size("_steps").alias("width"))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def find_rotation(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """A rotation that puts the largest part of most vectors first, and how many components
    of rotated vectors make up ``HEAD_SHARE`` of it."""
    share = min(1.0, 2 * SAMPLED_VECTORS / max(1, vectors.count()))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share * 1_000_000).limit(SAMPLED_VECTORS)
    rows = _matrix(sample.select("vector").toArrow().column(0), width).astype(float)
    _, weights, rotation = np.linalg.svd(rows.T @ rows)
    held = np.cumsum(weights) >= HEAD_SHARE * weights.sum()
    return rotation.T, int(held.argmax()) + 1


class _Search:
    """The best scores so far of a block of queries, and what is needed to raise them."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, limits: np.ndarray, rotation: np.ndarray, head: int, top: int):
        self.ids, self.queries, self.limits, self.rotation, self.head, self.top = ids, queries, limits, rotation, head, top
        self.lengths = np.sqrt((queries.astype(float)**2).sum(1))
        self.heads, self.rests = self._split(queries, self.lengths)
        self.best = np.zeros((3, 0), np.int64)                             # query, score, vector

    def _split(self, vectors: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first components after the rotation, and the length of the others."""
        heads = vectors @ self.rotation[:, :self.head]
        return heads, np.sqrt(np.maximum(0, lengths**2 - (heads * heads).sum(1)))

    def look(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Compare all queries with some vectors."""
        slack = 1e-9 * self.lengths * lengths.max() + 1e-6                 # for rounded sums
        open_queries = np.flatnonzero(self.lengths * lengths.max() + slack >= self.limits)
        if not len(open_queries):
            return
        heads, rests = self._split(vectors, lengths)
        for at in range(0, len(open_queries), TILE):
            rows = open_queries[at:at + TILE]
            bound = self.heads[rows] @ heads.T + np.outer(self.rests[rows], rests)
            i, j = np.nonzero(bound >= (self.limits[rows] - slack[rows])[:, None])
            i = rows[i]
            others = self.ids[i] != ids[j]
            self._score(i[others], j[others], ids, vectors)

    def _score(self, i: np.ndarray, j: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        step = max(1, QUERY_NUMBERS // vectors.shape[1])
        found = [self.best]
        for at in range(0, len(i), step):
            a, b = i[at:at + step], j[at:at + step]
            score = np.einsum("ij,ij->i", self.queries[a], vectors[b])
            good = score >= self.limits[a]
            found.append(np.stack([a[good], score[good], ids[b[good]]]))
        best = np.concatenate(found, axis=1)
        best = best[:, np.lexsort((best[2], -best[1], best[0]))]
        first = np.searchsorted(best[0], best[0])                          # where each query's scores begin
        rank = np.arange(best.shape[1]) - first
        self.best = best[:, rank < self.top]
        last = best[:, rank == self.top - 1]
        self.limits[last[0]] = np.maximum(self.limits[last[0]], last[1])


def _search_all(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, limits: np.ndarray, rotation: np.ndarray, head: int,
                top: int) -> DataFrame:
    """``query, query_id, score, vec_id``: in every task's share of the vectors, each query's best scores."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, size = _Search(ids, queries, limits.copy(), rotation, head, top), 2 * top
        for batch in batches:
            found, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), queries.shape[1])
            lengths, at = batch.column("length").to_numpy(), 0
            while at < len(found):                                         # few at first, to have limits soon
                search.look(found[at:at + size], rows[at:at + size], lengths[at:at + size])
                at, size = at + size, min(2 * size, TILE)
        query, score, vec_id = search.best
        yield pa.record_batch([query, ids[query], score, vec_id], names=["query", "query_id", "score", "vec_id"])

    return vectors.select("vec_id", "vector", "length").mapInArrow(run, "query long, query_id long, score long, vec_id long")


def _best(hits: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_top(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` highest inner products of every vector for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (numbers); ``is_query`` is a condition on
    ``vec_id``.  Components are taken in whole steps of one ``SCALE``-th, rounded down, so scores
    are whole numbers and exact.  Returns ``query_id, rank, vec_id, score``; equal scores go by
    the smaller ``vec_id``, and a query has fewer rows if there are fewer others.

    Vectors take no part if they or their identifier are null, if a component is null or not
    finite, or if their products could exceed 64 bits.  Only vectors with equally many components
    are compared, and none without components.  Rows with the query's own ``vec_id`` never count; where an identifier is
    repeated, each row takes a place, and each row that is a query has its own result.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "inner-products")
    usable = whole_vectors(vectors)
    # Of equal vectors, only the first few can be among the best: one place more than asked for,
    # since the query may be one of them.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    needed = usable.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= top + 1).drop("_copy")
    needed.repartitionByRange(RANGES, F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id").withColumn(
        "range", F.spark_partition_id()).write.partitionBy("range").parquet(f"{folder}/vectors")
    stored = spark.read.schema("vec_id long, vector array<int>, length double, width int, range int").parquet(f"{folder}/vectors")
    queries = settle(ordered_row_number(settle(usable.where(is_query)), ["width", "vec_id"], "query"))

    found = f"{folder}/found"
    spark.createDataFrame([], _FOUND).write.parquet(found)
    for width, first, last in queries.groupBy("width").agg(F.min("query"), F.max("query")).orderBy("width").collect():
        same = stored.where(F.col("width") == width)
        rotation, head = find_rotation(same, width)
        step = max(1, QUERY_NUMBERS // width)
        for start in range(first, last + 1, step):
            block = queries.where(F.col("query").between(start, min(last, start + step - 1))).orderBy("query").toArrow()
            ids, numbers = block.column("vec_id").to_numpy(), _matrix(block.column("vector"), width)
            limits = np.full(len(ids), np.iinfo(np.int64).min)
            longest = settle(_best(_search_all(same.where("range = 0"), ids, numbers, limits, rotation, head, top), top))
            last_places = longest.where(F.col("rank") == top).select("query", "score").toArrow()
            limits[last_places.column(0).to_numpy()] = last_places.column(1).to_numpy()
            others = _search_all(same.where("range > 0"), ids, numbers, limits, rotation, head, top)
            _best(longest.drop("rank").union(others), top).select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(found)
    return spark.read.schema(_FOUND).parquet(found)
