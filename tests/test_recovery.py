"""Jobs that die between their writes, services that are stopped, and late stream rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from geoenrich.__main__ import main
from geoenrich.operators import remote
from geoenrich.plans import jobs, radius, remote_jobs, runs, uploads
from geoenrich.session import run_folder
from geoenrich.sources import chunks, error_log, store
from geoenrich.streaming import enrichment, reports
from tests.oracle import assert_same

GAZETTEER = "postcode string, admin_district string, region string, latitude double, longitude double"


@pytest.fixture
def points(spark):
    """Made-up points: every second one has a postcode next to it."""
    rows = [(51.0 + i / 100, -1.0) for i in range(12)]
    gazetteer = [(f"A{i} 1AA", "d", "r", 51.0 + i / 100, -1.0) for i in range(0, 12, 2)]
    return spark.createDataFrame(rows, "lat double, lon double"), spark.createDataFrame(gazetteer, GAZETTEER)


@pytest.mark.parametrize("fails_after", ["chunks", "store", "log"])
def test_rerun_completes_every_output(spark, points, monkeypatch, fails_after):
    rows, gazetteer = points
    paths = jobs.RunPaths.under(run_folder(spark, f"dies-after-{fails_after}"))
    module, name = {"chunks": (chunks, "write_chunks"), "store": (store, "append_store"),
                    "log": (error_log, "append_records")}[fails_after]
    write = getattr(module, name)

    def write_and_die(*args):
        write(*args)
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(module, name, write_and_die)
        with pytest.raises(RuntimeError):
            jobs.enrich_nearest(spark, rows, gazetteer, paths)
    for _ in range(2):                                           # the second rerun finds nothing to do
        jobs.enrich_nearest(spark, rows, gazetteer, paths)
        saved = [(r["lat"], r["lon"]) for r in chunks.read_chunks(spark, paths.chunks).collect()]
        stored = store.read_store(spark, paths.store).collect()
        logged = [r["lat"] for r in error_log.read_records(spark, paths.errors).collect()]
        assert len(saved) == len(set(saved)) == 12
        assert sorted((r["lat"], r["lon"]) for r in stored) == sorted(saved) and len({r["id"] for r in stored}) == 12
        assert sorted(logged) == [51.0 + i / 100 for i in range(1, 12, 2)]


def test_invalid_row_stops_the_job_before_any_write(spark, points):
    rows, _ = points
    gazetteer = spark.createDataFrame([("TOO LONG POSTCODE", "d", "r", 51.0, -1.0)], GAZETTEER)
    paths = jobs.RunPaths.under(run_folder(spark, "refused"))
    with pytest.raises(ValueError):
        jobs.enrich_nearest(spark, rows, gazetteer, paths)
    assert chunks.read_chunks(spark, paths.chunks).isEmpty()


def test_recover_outputs(spark, sf0001):
    assert_same(runs.recover_interrupted_run(spark, sf0001), runs.RECOVER_INTERRUPTED_RUN_SQL, sf0001)


def _made_up_reply(lat: float, lon: float) -> remote.Reply:
    place = round((lat - 51) * 100)
    if place == 3:
        return remote.Reply(http_status=404, failure="HTTPError: 404 Not Found")
    if place == 4:
        return remote.Reply(http_status=503, failure="HTTPError: 503")
    found = [{"postcode": "A1 1AA", "admin_district": "d", "region": "r", "latitude": lat, "longitude": lon}] if place != 5 else None
    return remote.Reply(http_status=200, body=json.dumps({"status": 200, "result": found}))


@pytest.mark.parametrize("fails_after,bulk", [("replies", False), ("chunks", True), ("store", False)])
def test_stopped_service_repeats_no_request(spark, points, scratch, monkeypatch, fails_after, bulk):
    """Wherever a run of the second chunk dies, a rerun fills all outputs and asks only for the rest."""
    rows, _ = points
    calls = os.path.join(scratch, "calls")

    def single(lat: float, lon: float, timeout_s: float) -> remote.Reply:
        with open(calls, "a") as log:
            log.write(f"{lat!r}\n")
        return _made_up_reply(lat, lon)

    def many(request_body: str, timeout_s: float) -> remote.Reply:
        asked = json.loads(request_body)["geolocations"]
        with open(calls, "a") as log:
            log.writelines(f"{p['latitude']!r}\n" for p in asked)
        replies = [_made_up_reply(p["latitude"], p["longitude"]).body for p in asked]
        elements = [{"query": p, "result": json.loads(body)["result"] if body else None} for p, body in zip(asked, replies)]
        return remote.Reply(http_status=200, body=json.dumps({"status": 200, "result": elements}))

    paths = jobs.RunPaths.under(run_folder(spark, f"service-{fails_after}"))
    policy = remote.LookupPolicy(error_pause_s=0.0, requests_per_second=1000.0)
    settings = dict(policy=policy, partitions=2, parts=2)
    if bulk:
        run = lambda **more: remote_jobs.enrich_bulk(spark, rows, paths, transport=many, **settings, **more)
    else:
        run = lambda **more: remote_jobs.enrich_service(spark, rows, paths, single, **settings, **more)
    assert run(max_chunks=1).count() == 6
    module, name = {"replies": (chunks, "write_chunks"), "chunks": (chunks, "write_chunks"), "store": (store, "append_store")}[fails_after]
    write = getattr(module, name)

    def write_and_die(*args):
        if fails_after != "replies":
            write(*args)
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(module, name, write_and_die)
        with pytest.raises(RuntimeError):
            run()
    run()
    assert run().count() == 0
    asked = Counter(round((float(line) - 51) * 100) for line in open(calls))
    assert asked == {**{i: 1 for i in range(12)}, 4: 1 if bulk else 3}
    places = lambda rows: sorted(round((r["lat"] - 51) * 100) for r in rows.collect())
    assert places(chunks.read_chunks(spark, paths.chunks)) == places(store.read_store(spark, paths.store)) == list(range(12))
    assert store.read_store(spark, paths.store).select("id").distinct().count() == 12
    assert places(error_log.read_records(spark, paths.errors)) == ([] if bulk else [3, 4, 5])


def test_tasks_share_the_request_budget(spark):
    """The rate never exceeds the limit, and a task that is done early leaves its share to the other."""
    rows = spark.createDataFrame([(51.0 + i / 1000, -1.0) for i in range(30)], "lat double, lon double")

    def fails_in_one_task(lat: float, lon: float, timeout_s: float) -> remote.Reply:
        return remote.Reply(http_status=503 if TaskContext.get().partitionId() == 0 else 200, body="{}")

    policy = remote.LookupPolicy(requests_per_second=10.0, error_pause_s=0.0, round_s=2.0)
    log = remote.fetch_replies(rows, fails_in_one_task, policy, partitions=2).toPandas().sort_values("requested_at")
    times = log["requested_at"].astype("datetime64[us]").astype("int64").to_numpy() / 1e6
    assert len(log[["lat", "lon"]].drop_duplicates()) == 30 and set(log["attempt"]) == {1, 2, 3}
    assert max(np.count_nonzero((times >= t) & (times < t + 2)) for t in times) <= 22
    assert np.median(np.diff(times[-9:])) < 0.15                  # half the budget would be 0.2 apart


def test_lookup_command(spark, points, scratch, monkeypatch):
    rows, _ = points
    rows.write.parquet(f"{scratch}/coord_points.parquet")
    monkeypatch.setattr(remote, "http_transport", lambda address: lambda lat, lon, timeout_s: _made_up_reply(lat, lon))
    main(["lookup", "--tables", scratch, "--out", f"{scratch}/run", "--service", "made-up"])
    assert store.read_store(spark, f"{scratch}/run/store").count() == 12


def test_windows_and_late_rows_account_for_every_row(spark, scratch):
    schema = "source_file string, line_no bigint, lat double, lon double, captured_at timestamp"
    day = lambda d: dt.datetime(2026, 3, d, 12, tzinfo=dt.timezone.utc)
    deliveries = [[day(1), day(2), day(9)], [day(3), day(9), day(10), None], [day(8), day(1)]]
    for number, times in enumerate(deliveries):
        spark.createDataFrame([("f", i, 51.0, None, t) for i, t in enumerate(times)], schema).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/in")
        enrichment.run_to_completion(reports.points_per_window_stream(
            spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint", schema))
    counted = {r["window_start"].day: r["n_points"] for r in reports.window_counts(spark, f"{scratch}/out").collect()}
    late = spark.read.parquet(f"{scratch}/out/late")
    assert counted == {1: 1, 2: 1, 8: 1, 9: 2, 10: 1} and late.count() == 2


@pytest.mark.parametrize("query,sql", [
    (radius.radius_sensitivity, radius.RADIUS_SENSITIVITY_SQL),
    (radius.match_distance_percentiles, radius.MATCH_DISTANCE_PERCENTILES_SQL),
    (uploads.swapped_coordinates, uploads.SWAPPED_COORDINATES_SQL),
], ids=lambda case: getattr(case, "__name__", ""))
def test_reports_match_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001, rel=1e-7)


def test_replayed_log_is_put_in_order_once(spark, sf0001, monkeypatch):
    """However many chunks a replay has, the log is grouped by point a single time in each run."""
    from geoenrich.operators import remote
    calls, original = [], getattr(remote, "recorded_answers", None)
    monkeypatch.setattr(remote, "recorded_answers", lambda *args: calls.append(1) or original(*args))
    assert runs.enrich_service_resumable(spark, sf0001, parts=4).count() > 0
    assert len(calls) == 2
