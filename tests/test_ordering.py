"""Running values over batches and slices, against plain Python."""

from __future__ import annotations

import random

import pytest

from geoenrich.operators import ordering


@pytest.fixture
def small_batches(spark):
    """Arrow batches of three rows, so that groups span many of them."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    yield
    spark.conf.set(key, before)


def test_running_values_cross_batches_and_slices(spark, small_batches):
    draw = random.Random(4)
    rows = [(draw.choice(["a", "b", None]), i, draw.choice([None, float(draw.randint(-9, 9))])) for i in range(200)]
    rows += [("hot", i, float(i % 7)) for i in range(300)]
    table = spark.createDataFrame(rows, "g string, i long, v double")
    sums, tops, before, expected = {}, {}, {}, {}
    for g, i, v in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        before = tops.get(g)
        sums[g] = sums.get(g, 0.0) + (v or 0.0)
        tops[g] = v if before is None else before if v is None else max(before, v)
        expected[g, i] = sums[g], tops[g], before
    out = ordering.ordered_running(table, ["g"], ["i"], "v", "running_sum", num_partitions=5)
    out = ordering.ordered_running(out, ["g"], ["i"], "v", "running_max", how="max", num_partitions=5)
    out = ordering.max_before(out, ["g"], ["i"], "v", "max_above", num_partitions=5)
    got = {(r["g"], r["i"]): (r["running_sum"], r["running_max"], r["max_above"]) for r in out.collect()}
    assert got == expected
