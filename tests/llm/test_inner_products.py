"""The search for the highest inner products against all products."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from geoenrich.llm import inner_products


def expected(rows: list[tuple], top: int) -> list[tuple]:
    usable = [(vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
              if vec_id is not None and vector and all(x is not None and math.isfinite(x) for x in vector)]
    result = []
    for query_id, query in usable:
        if query_id % 3 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, vector)), vec_id) for vec_id, vector in usable
                            if vec_id != query_id and len(vector) == len(query))
            result += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("small", [True, False])
def test_equals_all_products(spark, monkeypatch, small):
    """Equal vectors on a third of the rows, ties, zeros, opposite and very long vectors, other
    widths, unusable rows and a repeated identifier; with small blocks every query block and
    range takes part."""
    if small:
        monkeypatch.setattr(inner_products, "QUERY_NUMBERS", 40)
        monkeypatch.setattr(inner_products, "TILE", 3)
        monkeypatch.setattr(inner_products, "RANGES", 5)
    draw = random.Random(8)
    rows = [(i, [draw.gauss(0, 1) * (1 + 50 * (i % 17 == 0)) for _ in range(8)]) for i in range(120)]
    rows += [(i, [0.5] * 8) for i in range(120, 180)] + [(i, [float(i % 2), *[0.0] * 7]) for i in range(180, 190)]
    rows += [(190, [0.0] * 8), (191, [-0.5] * 8), (192, [1e5] * 8), (193, None), (194, [None] * 8), (195, [math.nan] + [0.0] * 7),
             (196, [math.inf] * 8), (198, []), (201, [1.0, 2.0]), (204, [2.0, 1.0]), (207, [3.0]), (None, [9.0] * 8), (5, [0.5] * 8)]
    vectors = spark.createDataFrame([(*row, 1.0) for row in rows], "vec_id long, embedding array<double>, score double").repartition(4)
    found = inner_products.search_top(vectors, F.col("vec_id") % 3 == 0, top=4)
    assert sorted(map(tuple, found.collect())) == expected(rows, 4)


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert inner_products.search_top(vectors, F.col("vec_id") % 3 == 0).collect() == []
