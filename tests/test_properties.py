"""Properties: results do not depend on partitioning; single and bulk lookups agree."""

import json

import pytest

from geoenrich.operators import remote, replies
from geoenrich.plans import nearest, reports, runs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("query", [nearest.nearest_postcode, reports.quality_report, runs.split_chunks])
def test_partition_count_does_not_matter(spark, sf0001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(query(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _rows(query(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def _answer(lat, lon):
    """A made-up service answer for one point: a match for most points, none for some."""
    if round(lat * 1e6) % 5 == 0:
        return []
    return [{"postcode": f"P{round(lat * 1e6) % 97}", "admin_district": "d", "region": "r",
             "latitude": lat, "longitude": lon}]


def test_single_and_bulk_agree(spark):
    pts = spark.createDataFrame([(51.0 + k * 1e-5, -1.0 - k * 1e-5) for k in range(230)], "lat double, lon double")

    def single(lat, lon, timeout_s):
        return remote.Reply(http_status=200, body=json.dumps({"status": 200, "result": _answer(lat, lon)}))

    def bulk(body, timeout_s):
        points = json.loads(body)["geolocations"]
        result = [{"query": p, "result": _answer(p["latitude"], p["longitude"]) or None} for p in points]
        return remote.Reply(http_status=200, body=json.dumps({"status": 200, "result": result}))

    from geoenrich.operators import ordering
    one = replies.remote_outcomes(remote.fetch_replies(pts, single, partitions=3))
    batches = ordering.fixed_batches(pts, 100)
    many = replies.latest_bulk_outcome_per_point(replies.bulk_outcomes(remote.fetch_bulk_replies(batches, bulk, partitions=2)))
    cols = ["lat", "lon", "postcode", "estado_api", "descripcion_estado"]
    assert _rows(one.select(*cols)) == _rows(many.select(*cols))
    assert one.count() == 230
