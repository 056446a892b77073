"""Approximate reports keep their stated error bounds; sampling is reproducible."""

import math
import os

import pytest
from pyspark.sql import functions as F

from geoenrich.operators import clean, sketches
from geoenrich.plans import approx
from geoenrich.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates(spark, folder):
    data = os.path.join(data_root(), folder)
    rows = read_table(spark, data, "saved_chunks").filter(F.col("postcode").isNotNull())
    exact = {r.region: r.n for r in rows.groupBy("region").agg(F.count_distinct("postcode").alias("n")).collect()}
    exact_all = rows.select("postcode").distinct().count()
    for r in approx.approx_distinct_postcodes(spark, data).collect():
        want = exact_all if r.scope == "all" else exact[r.region]
        if want < 100:
            assert r.approx_postcodes == want
        else:
            assert abs(r.approx_postcodes - want) <= 0.05 * want


def test_quantile_ranks(spark, sf001):
    pts = clean.clean_points(read_table(spark, sf001, "coord_points"))
    values = {c: sorted(r[c] for r in pts.select(c).collect()) for c in ("lat", "lon")}
    for r in approx.approx_quantiles_coordinates(spark, sf001).collect():
        vals = values[r.column_name]
        n = len(vals)
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, folder):
    data = os.path.join(data_root(), folder)
    rows = read_table(spark, data, "result_store").filter(F.col("postcode").isNotNull())
    n = rows.count()
    exact = {r.postcode: r.c for r in rows.groupBy("postcode").agg(F.count("*").alias("c")).collect()}
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    got = {r.postcode: r.approx_count for r in approx.approx_top_postcodes(spark, data).collect()}
    assert len(got) <= 10
    for pc, est in got.items():
        assert exact[pc] - n / 1000 <= est <= exact[pc]
        assert exact[pc] >= tenth - n / 1000
    for pc, c in exact.items():
        if c > n / 10:
            assert pc in got


def test_heavy_hitters_under_skew(spark):
    # One value on a third of the rows, many rare ones: the bound holds per task and merged.
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(
        (F.col("id") % 5000).cast("string")).alias("v")).repartition(6)
    got = {r.v: r.estimate for r in sketches.heavy_hitters(df, "v", k=3, counters=50).collect()}
    assert 10000 - 30000 / 51 <= got["HOT"] <= 10000


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = {tuple(r) for r in approx.sample_points(spark, sf001).collect()}
    b = {tuple(r) for r in approx.sample_points(spark, sf001).collect()}
    n = clean.clean_points(read_table(spark, sf001, "coord_points")).count()
    assert a == b
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    assert a != {tuple(r) for r in approx.sample_points(spark, sf001, seed=7).collect()}
