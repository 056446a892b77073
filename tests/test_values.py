"""Single values that once came out wrong."""

from __future__ import annotations

import json

from geoenrich.functions.values import double_text
from geoenrich.operators import profiling, spatial
from geoenrich.sources import error_log


def test_doubles_keep_their_digits(spark):
    values = [0.0012345678901234567, 0.00012345678901234567, -0.1, 1.0, 123456789012345.6, 1e-5, 2.5e20, 51.123456]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    texts = {r["v"]: r["t"] for r in rows.select("v", double_text(rows["v"]).alias("t")).collect()}
    assert all(float(text) == value for value, text in texts.items())
    assert texts[0.0012345678901234567] == repr(0.0012345678901234567)


def test_skewness_of_a_column_without_values(spark):
    rows = spark.createDataFrame([(1.0, None), (2.0, None), (9.0, None)], "a double, b double")
    found = {r["column_name"]: r["skewness"] for r in profiling.skewness(rows).collect()}
    assert found["b"] is None and found["a"] > 0


def test_long_error_texts_parse(spark):
    """Made-up log lines with an error text of a megabyte."""
    record = json.dumps({"lat": 51.0, "lon": -1.0, "error": 'x\\"' * 300_000, "timestamp": 1.5})
    lines = spark.createDataFrame([("f", 1, record + record), ("f", 2, record[:-5])], "log_file string, line_no long, line string")
    records, broken = error_log.parse_log(lines)
    assert records.count() == 2 and broken.count() == 1


def test_positions_at_the_pole_and_antimeridian_stop_nothing(spark):
    gazetteer = spark.createDataFrame(
        [("P", "d", "r", 90.0, 0.0), ("Q", "d", "r", 10.0, 179.99999), ("A", "d", "r", 51.0, 0.0)],
        "postcode string, admin_district string, region string, latitude double, longitude double")
    points = spark.createDataFrame([(51.0, 0.0)], "lat double, lon double")
    assert [r["postcode"] for r in spatial.nearest_postcode(points, gazetteer).collect()] == ["A"]


def test_many_equally_frequent_points_without_broadcast(spark):
    """More points share the highest frequency than can be hot; each row still comes out once."""
    points = spark.range(4_500).selectExpr("50 + (id % 1500) / 1000 AS lat", "0D AS lon", "id")
    gazetteer = spark.createDataFrame(
        [("A", "d", "r", 51.0, 0.0)], "postcode string, admin_district string, region string, latitude double, longitude double")
    index = spatial.build_index(gazetteer, broadcast_limit=0)
    found = spatial.nearest_postcode(points, gazetteer, index=index)
    assert found.count() == found.select("id").distinct().count() == 4_500
    assert found.where("postcode = 'A'").count() == 3
