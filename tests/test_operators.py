"""Edge cases of the operators on small tables built here (odd rows included)."""

import math
import random

import pytest
from pyspark.sql import functions as F

from geoenrich.operators import clean, ordering, profiling, quality, spatial, statistics

NAN = float("nan")


def test_drop_nulls_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (NAN,), (None,)], "v double")
    assert clean.drop_nulls(df).collect() == [(1.0,)]


def test_drop_duplicates_keeps_first_by_order(spark):
    df = spark.createDataFrame([(1.0, 2.0, "b", 5), (1.0, 2.0, "a", 9), (1.0, 2.0, "a", 3),
                                (None, None, "z", 1), (None, None, "y", 2), (NAN, 1.0, "q", 1)],
                               "lat double, lon double, f string, n int")
    out = {(r.lat, r.lon) if r.lat == r.lat else ("nan", r.lon): (r.f, r.n)
           for r in clean.drop_duplicates(df, ["lat", "lon"], ["f", "n"]).collect()}
    assert out[(1.0, 2.0)] == ("a", 3)
    assert out[(None, None)] == ("y", 2)
    assert out[("nan", 1.0)] == ("q", 1)


def test_cast_float_is_double_and_bad_values_fail(spark):
    df = spark.createDataFrame([("50.898352",), ("60.9",), (None,)], "v string")
    assert [r.v for r in clean.cast_columns(df, {"v": "float"}).collect()] == [50.898352, 60.9, None]
    with pytest.raises(Exception):
        clean.cast_columns(spark.createDataFrame([("x",)], "v string"), {"v": "float"}).collect()


def test_rename_ignores_unknown_and_chain_rejects_non_tables(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    assert clean.rename_columns(df, {"lat": "latitude", "elevation": "height"}).columns == ["latitude", "lon"]
    with pytest.raises(TypeError):
        clean.clean_chain([(1.0, 2.0)])


def test_box_keeps_corners_only(spark):
    pts = [(49.9, -8.6), (60.9, 1.8), (49.9, 1.8), (60.9, -8.6), (49.899999, -8.6), (60.900001, 1.8),
           (55.0, -8.600001), (55.0, 1.800001), (NAN, 0.0), (None, 0.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    assert sorted(map(tuple, clean.bbox_filter(df).collect())) == sorted(pts[:4])


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def _brute(points, gaz, radius=100.0):
    out = {}
    for lat, lon in points:
        best = None
        for pc, _, _, glat, glon in gaz:
            if glat is None or glon is None or glat != glat or glon != glon:
                continue
            d = _haversine(lat, lon, glat, glon)
            if d <= radius and (best is None or (d, pc) < best):
                best = (d, pc)
        out[(lat, lon)] = best[1] if best else None
    return out


GAZ_SCHEMA = "postcode string, admin_district string, region string, latitude double, longitude double"


def test_equidistant_edges_and_meridian(spark):
    gaz = [("B1 1AA", "d", "r", 51.0, 0.0005), ("A1 1AA", "d", "r", 51.0, -0.0005),  # equidistant from (51, 0)
           ("C1 1AA", "d", None, 53.00085, -1.0), ("D1 1AA", None, "r", None, None)]
    g = spark.createDataFrame(gaz, GAZ_SCHEMA)
    pts = spark.createDataFrame([(51.0, 0.0), (53.0, -1.0), (40.0, 0.0)], "lat double, lon double")
    got = {(r.lat, r.lon): r.postcode for r in spatial.nearest_postcode(pts, g, 100.0).collect()}
    assert got == {(51.0, 0.0): "A1 1AA", (53.0, -1.0): "C1 1AA", (40.0, 0.0): None}


def test_empty_gazetteer_keeps_every_point(spark):
    g = spark.createDataFrame([], GAZ_SCHEMA)
    pts = spark.createDataFrame([(51.0, 0.0), (52.0, 1.0)], "lat double, lon double")
    out = spatial.nearest_postcode(pts, g, 100.0).collect()
    assert len(out) == 2 and all(r.postcode is None for r in out)


@pytest.mark.parametrize("radius", [100.0, 5_000.0, 3_000_000.0])
def test_nearest_has_no_seams(spark, radius):
    """Positions at the poles and on both sides of the 180th meridian are found like others."""
    draw, reach = random.Random(2), math.degrees(radius / 6371008.8)
    centres = [(88.0, 179.99), (90.0, 0.0), (-90.0, 12.0), (-89.9999, -60.0), (51.5, 180.0), (-16.5, -179.9995), (0.0, 179.5), (60.0, 1.0)]
    near = lambda at: (max(-90.0, min(90.0, at[0] + draw.uniform(-1, 1) * reach)),
                       (at[1] + draw.uniform(-1, 1) * reach / max(1e-4, math.cos(math.radians(at[0]))) + 180) % 360 - 180)
    gaz = [(f"P{i:03}", "d", "r", *near(centres[i % 8])) for i in range(80)] + [("EDGE", "d", "r", 0.0, 179.5), ("SAME", "d", "r", 51.5, -180.0)]
    points = centres + [near(centres[i % 8]) for i in range(400)]
    g = spark.createDataFrame(gaz, "postcode string, admin_district string, region string, latitude double, longitude double")
    found = spatial.nearest_postcode(spark.createDataFrame(points, "lat double, lon double"), g, radius).collect()
    assert {(r.lat, r.lon): r.postcode for r in found} == _brute(points, gaz, radius)
    assert sum(r.postcode is not None for r in found) > 50


@pytest.mark.parametrize("broadcast_limit", [spatial.DEFAULT_BROADCAST_LIMIT, 0])
def test_grid_join_equals_brute_force(spark, broadcast_limit):
    rnd = random.Random(7)
    gaz = [(f"P{i:04d}", f"d{i % 5}", "r", 55.0 + rnd.uniform(-0.01, 0.01), -2.0 + rnd.uniform(-0.02, 0.02))
           for i in range(300)]
    gaz += [("Z0 0AA", "dup", "r", gaz[0][3], gaz[0][4])]  # shares a position with P0000
    pts = [(55.0 + rnd.uniform(-0.012, 0.012), -2.0 + rnd.uniform(-0.022, 0.022)) for _ in range(400)]
    rows = pts + [pts[0]] * 50  # one coordinate on many rows
    g = spark.createDataFrame(gaz, GAZ_SCHEMA)
    df = spark.createDataFrame(rows, "lat double, lon double")
    index = spatial.build_index(g, 100.0, broadcast_limit=broadcast_limit)
    got = spatial.nearest_postcode(df, g, 100.0, index=index).collect()
    want = _brute(pts, gaz)
    assert len(got) == len(rows)
    assert all(r.postcode == want[(r.lat, r.lon)] for r in got)


def test_k_nearest_ranks(spark):
    gaz = [("A", "d", "r", 51.0, 0.0003), ("B", "d", "r", 51.0, 0.0001), ("C", "d", "r", 51.0, -0.0002),
           ("D", "d", "r", 51.0, 0.0004), ("E", "d", "r", 51.5, 0.0)]
    g = spark.createDataFrame(gaz, GAZ_SCHEMA)
    pts = spark.createDataFrame([(51.0, 0.0)], "lat double, lon double")
    out = [(r["rank"], r.postcode) for r in spatial.k_nearest_postcodes(pts, g, 3).orderBy("rank").collect()]
    assert out == [(1, "B"), (2, "C"), (3, "A")]


@pytest.mark.parametrize("n,chunks", [(1450, 725), (999, 999), (10, 10)])
def test_split_chunks_counts(spark, n, chunks):
    df = spark.range(n).select((F.col("id") * 0.001).alias("lat"), F.lit(0.0).alias("lon"))
    out = ordering.split_chunks(df, 500)
    assert out.select("chunk_id").distinct().count() == chunks
    first = out.orderBy("lat").limit(3).collect()
    assert [r.chunk_id for r in first][0] == 0


def test_fixed_batches_sizes(spark):
    df = spark.range(250).select((F.col("id") * 0.5).alias("lat"), (-F.col("id")).cast("double").alias("lon"))
    out = ordering.fixed_batches(df, 100).orderBy("batch_id").collect()
    assert [r.n_points for r in out] == [100, 100, 50]
    assert out[0].geolocations[0].latitude == 0.0 and out[2].geolocations[-1].latitude == 124.5


def test_row_numbers_are_a_permutation(spark):
    df = spark.range(5000).select((F.rand(3) * 100).alias("v"))
    got = sorted(r.row_number for r in ordering.ordered_row_number(df, ["v"]).collect())
    assert got == list(range(1, 5001))


def test_running_sum_and_max_before_with_a_hot_group(spark):
    rnd = random.Random(1)
    rows = [("hot" if i % 3 else f"g{i % 7}", i, float(rnd.randint(0, 100))) for i in range(3000)]
    rows.append((None, 5000, 1.0))
    df = spark.createDataFrame(rows, "g string, k long, v double")
    run = {(r.g, r.k): r.s for r in ordering.ordered_running(df, ["g"], ["k"], "v", "s", num_partitions=6).collect()}
    prev = {(r.g, r.k): r.m for r in ordering.max_before(df, ["g"], ["k"], "v", "m", num_partitions=6).collect()}
    totals, maxima = {}, {}
    for g, k, v in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        assert prev[(g, k)] == maxima.get(g)
        totals[g] = totals.get(g, 0.0) + v
        maxima[g] = max(maxima.get(g, v), v)
        assert run[(g, k)] == totals[g]


def test_exact_quantiles(spark):
    import numpy as np
    rows = [("a", float(v)) for v in (1, 2, 3, 4, 10)] + [(None, float(v)) for v in range(7)] + [("b", 5.0)] * 4
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.p): r.quantile for r in statistics.exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"]).collect()}
    assert [got[("a", p)] for p in (0.25, 0.5, 0.75)] == [2.0, 3.0, 4.0]
    assert got[(None, 0.5)] == float(np.median(range(7)))
    assert got[("b", 0.75)] == 5.0


def test_quality_statistics_on_odd_columns(spark):
    df = spark.createDataFrame([("a", 10.0, None), ("a", 9.0, None), (None, 10.0, None), (None, 9.0, None),
                                (None, NAN, None)], "s string, x double, z string")
    rows = {r.columna: r for r in quality.column_profile(df).collect()}
    s, x, z = rows["s"], rows["x"], rows["z"]
    assert (s.cantidad_nulos, s.porcentaje_nulos, s.valores_unicos, s.porcentaje_unicos, s.duplicados) == (3, 60.0, 1, 20.0, 3)
    assert x.registro_mas_comun == "9.0" and x.registro_menos_comun == "9.0" and x.cantidad_nulos == 1
    assert z.registro_mas_comun is None and z.valores_unicos == 0
    empty = quality.column_profile(spark.createDataFrame([], "s string")).collect()
    assert empty[0].total_registros == 0 and empty[0].porcentaje_nulos is None


def test_profile_numbers(spark):
    df = spark.createDataFrame([(float(v), 3.0) for v in (1, 2, 3, 4, 10)], "x double, c double")
    d = {r.column_name: r for r in profiling.describe_numeric(df).collect()}
    assert (d["x"].q25, d["x"].q50, d["x"].q75) == (2.0, 3.0, 4.0)
    sk = {r.column_name: r.skewness for r in profiling.skewness(df).collect()}
    assert sk == {"x": 1.70, "c": 0.0}
    hist = profiling.histogram(df, ["c"]).collect()
    assert len(hist) == 1 and hist[0]["count"] == 5
    corr = {(r.col_a, r.col_b): r.corr for r in profiling.correlation_matrix(df).collect()}
    assert corr[("x", "c")] is None and corr[("x", "x")] == 1.0 and corr[("c", "c")] is None
