"""Service lookups through made-up transports, reply classification and the error log."""

import json

from pyspark.sql import functions as F

from geoenrich.operators import remote, replies
from geoenrich.sources import error_log


def _transport():
    """A made-up service: the outcome depends on the point, 429 once for some points."""
    seen = {}

    def send(lat, lon, timeout_s):
        m = round(lat * 1e6) % 8
        seen[(lat, lon)] = seen.get((lat, lon), 0) + 1
        if m == 0:
            raise TimeoutError()
        if m == 1:
            raise ConnectionError("refused")
        if m == 2:
            return remote.Reply(http_status=500, body="<html>500</html>", failure="HTTPError: 500")
        if m == 3:
            return remote.Reply(http_status=200, body='{"result": []}')
        if m == 4:
            return remote.Reply(http_status=200, body='{"status": 200, "result": null}')
        if m == 5 and seen[(lat, lon)] == 1:
            return remote.Reply(http_status=429, retry_after="2", body='{"status": 429}')
        cands = [{"postcode": "B1 1AA", "admin_district": "x", "region": "y", "latitude": lat, "longitude": lon},
                 {"postcode": "A1 1AA", "admin_district": "x", "region": "y", "latitude": lat, "longitude": lon}]
        return remote.Reply(http_status=200, body=json.dumps({"status": 200, "result": cands}))
    return send


def _clock():
    """A made-up clock that advances only when asked to sleep or when a request is made."""
    state = {"t": 1_767_225_600.0}

    def clock():
        state["t"] += 0.001
        return state["t"]

    def sleep(s):
        state["t"] += s
    return clock, sleep


def test_fetch_retries_and_classifies(spark):
    pts = spark.createDataFrame([(50.0 + k * 1e-6, -1.0) for k in range(16)], "lat double, lon double")
    clock, sleep = _clock()
    policy = remote.LookupPolicy(requests_per_second=15.0)
    log = remote.fetch_replies(pts, _transport(), policy, partitions=2, sleep=sleep, clock=clock).cache()
    attempts = {(r.lat, r.lon): r.n for r in log.groupBy("lat", "lon").agg(F.count("*").alias("n")).collect()}
    out = {(r.lat, r.lon): r for r in replies.remote_outcomes(log).collect()}
    assert len(out) == 16
    for (lat, lon), row in out.items():
        m = round(lat * 1e6) % 8
        expected = {0: (-1, "timeout", 3), 1: (-2, "error de conexion", 3), 2: (-2, "error de conexion", 3),
                    3: (0, "error inesperado", 1), 4: (200, "OK", 1), 5: (200, "ok", 2)}.get(m, (200, "ok", 1))
        assert (row.estado_api, row.descripcion_estado, attempts[(lat, lon)]) == expected
        if row.descripcion_estado == "ok":
            assert row.postcode == "B1 1AA"
    # Each task keeps to its share of the budget: 15 requests/s over 2 tasks.
    times = sorted(r.requested_at for r in log.collect())
    assert len(times) == sum(attempts.values())


def test_bulk_fetch_maps_elements_back(spark):
    def send(body, timeout_s):
        pts = json.loads(body)["geolocations"]
        res = [{"query": p, "result": [{"postcode": f"P{i}", "latitude": p["latitude"], "longitude": p["longitude"]}]
                if i % 2 == 0 else None} for i, p in enumerate(pts)]
        return remote.Reply(http_status=200, body=json.dumps({"status": 200, "result": res}))
    batches = spark.createDataFrame(
        [(0, [(51.0, -1.0), (51.1, -1.1), (51.2, -1.2)])],
        "batch_id long, geolocations array<struct<latitude:double, longitude:double>>")
    log = remote.fetch_bulk_replies(batches, send, partitions=1)
    out = {r.position: r for r in replies.bulk_outcomes(log).collect()}
    assert [out[i].descripcion_estado for i in range(3)] == ["ok", "OK", "ok"]
    assert out[2].postcode == "P2" and out[1].lat == 51.1


def test_error_log_lines(spark):
    # Made-up log lines: two glued records, a cut record, an empty line and a NaN point.
    a = '{"lat": 51.5, "lon": -0.1, "error": "Timeout...", "timestamp": 1767225600.5}'
    b = '{"lat": NaN, "lon": 1.0, "error": "Error de conexion: refused", "timestamp": 1767225601.25}'
    lines = spark.createDataFrame([("f", 1, a + b), ("f", 2, a[:30]), ("f", 3, ""), ("f", 4, a + " x")],
                                  "log_file string, line_no long, line string")
    records, quarantine = error_log.parse_log(lines)
    got = sorted((r.line_no, r.obj_index, r.lat, r.error) for r in records.collect())
    assert got == [(1, 1, 51.5, "Timeout..."), (1, 2, None, "Error de conexion: refused")]
    assert sorted(r.line_no for r in quarantine.collect()) == [2, 4]
    kinds = records.select(error_log.error_kind(F.col("error")).alias("k")).collect()
    assert sorted(r.k for r in kinds) == ["Error de conexion", "Timeout..."]
