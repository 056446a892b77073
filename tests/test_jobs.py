"""Jobs: reruns, restarts, validation, retries and merges."""

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from geoenrich.plans import jobs, runs
from geoenrich.session import run_folder
from geoenrich.sources import chunks as chunk_files
from geoenrich.sources import store
from geoenrich.sources.tables import ENRICHED_COLUMNS, read_table
from tests.conftest import data_root


def _tables(spark, folder):
    return (read_table(spark, folder, "coord_points"), read_table(spark, folder, "postcode_ref"),
            read_table(spark, folder, "saved_chunks"), read_table(spark, folder, "result_store"))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*ENRICHED_COLUMNS).collect())


def test_rerun_writes_nothing(spark, sf0001):
    rows, gaz, saved, stored = _tables(spark, sf0001)
    paths = jobs.RunPaths.under(run_folder(spark, "rerun"))
    first = jobs.enrich_nearest(spark, rows, gaz, paths, saved, stored).count()
    files = chunk_files.read_chunks(spark, paths.chunks).count()
    assert first > 0
    assert jobs.enrich_nearest(spark, rows, gaz, paths, saved, stored).count() == 0
    assert chunk_files.read_chunks(spark, paths.chunks).count() == files
    assert store.read_store(spark, paths.store).count() == first


def test_resume_is_complete_and_idempotent(spark, sf0001):
    rows, gaz, saved, stored = _tables(spark, sf0001)
    paths = jobs.RunPaths.under(run_folder(spark, "resume"))
    once = _rows(jobs.resume(spark, rows, gaz, paths, saved, stored))
    stored_after = store.read_store(spark, paths.store).count()
    again = _rows(jobs.resume(spark, rows, gaz, paths, saved, stored))
    assert once == again
    assert store.read_store(spark, paths.store).count() == stored_after
    assert len(once) == len({(r[0], r[1]) for r in once})


def test_chunk_loop_stop_and_restart_equals_one_run(spark, sf0001):
    rows, gaz, saved, _ = _tables(spark, sf0001)
    stopped = jobs.RunPaths.under(run_folder(spark, "loop-stopped"))
    partial = jobs.chunked_enrichment(spark, rows, gaz, stopped, saved, parts=20, max_rounds=5).count()
    finished = _rows(jobs.chunked_enrichment(spark, rows, gaz, stopped, saved, parts=20))
    single = _rows(jobs.enrich_nearest(spark, rows, gaz, jobs.RunPaths.under(run_folder(spark, "one")),
                                       saved, read_table(spark, sf0001, "result_store")))
    assert 0 < partial < len(finished)
    assert finished == single


def test_validation_fails_before_writing(spark):
    bad = spark.createDataFrame([(51.0, -1.0, "ABCDEFGHIJKLM", None, None, None, None, 200, "ok")],
                                ", ".join(f"{c} {t}" for c, t in zip(ENRICHED_COLUMNS, [
                                    "double", "double", "string", "string", "string", "double", "double",
                                    "bigint", "string"])))
    target = run_folder(spark, "invalid")
    with pytest.raises(ValueError):
        store.append_store(store.new_store_rows(bad, spark.createDataFrame([], store.STORE_SCHEMA)), target)
    assert store.read_store(spark, target).count() == 0


def test_retry_replaces_only_failures(spark, sf001):
    out = runs.retry_failed_lookups(spark, sf001)
    saved = read_table(spark, sf001, "saved_chunks").select(*ENRICHED_COLUMNS).distinct()
    ok_before = saved.filter(~F.col("estado_api").isin(-1, -2, 0)).count()
    ok_after = out.filter(~F.col("estado_api").isin(-1, -2, 0)).count()
    assert ok_after >= ok_before
    assert out.count() <= saved.count()


def test_upsert_keeps_ids_and_appends_new_points(spark, sf001):
    merged = runs.upsert_store_results(spark, sf001)
    old = read_table(spark, sf001, "result_store")
    assert merged.count() >= old.count()
    joined = merged.join(old.select("id", F.col("lat").alias("olat")), "id")
    assert joined.filter(F.col("lat") != F.col("olat")).count() == 0
    assert merged.select("id").distinct().count() == merged.count()


def _parse_line(line):
    """Brute-force reference: split a line into complete JSON objects, or None if broken."""
    dec, i, out = json.JSONDecoder(), 0, []
    while i < len(line):
        try:
            obj, j = dec.raw_decode(line, i)
        except ValueError:
            return None
        out.append(obj)
        i = j
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_error_log_equals_python_parser(spark, folder):
    data = os.path.join(data_root(), folder)
    lines = read_table(spark, data, "error_log_lines").collect()
    want = []
    for r in lines:
        objs = _parse_line(r.line or "")
        for k, o in enumerate(objs or [], start=1):
            lat = o.get("lat")
            want.append((r.log_file, r.line_no, k, None if lat != lat else lat, o.get("error")))
    got = [(r.log_file, r.line_no, r.obj_index, r.lat, r.error) for r in runs.ingest_error_log(spark, data).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_store_append_twice_appends_nothing(spark, sf0001):
    target = run_folder(spark, "append-twice") + "/store"
    first = runs.append_new_results(spark, sf0001, target).count()
    assert first > 0
    assert runs.append_new_results(spark, sf0001, target).count() == first


def test_main_job_logs_each_unmatched_point(spark, sf0001):
    from geoenrich.sources import error_log
    rows, gaz, saved, stored = _tables(spark, sf0001)
    paths = jobs.RunPaths.under(run_folder(spark, "logged"))
    new = jobs.enrich_nearest(spark, rows, gaz, paths, saved, stored)
    unmatched = {(r.lat, r.lon) for r in new.filter("descripcion_estado = 'OK'").collect()}
    logged = error_log.read_records(spark, paths.errors).collect()
    assert {(r.lat, r.lon) for r in logged} == unmatched and len(logged) == len(unmatched)
    assert all(r.error == "No se encontro ningun resultado" for r in logged)


def test_chunk_loop_keeps_its_cut_after_a_stop(spark, sf0001):
    rows, gaz, saved, stored = _tables(spark, sf0001)
    whole = jobs.chunked_enrichment(spark, rows, gaz, jobs.RunPaths.under(run_folder(spark, "whole")), saved, parts=10)
    paths = jobs.RunPaths.under(run_folder(spark, "stopped"))
    first = jobs.chunked_enrichment(spark, rows, gaz, paths, saved, parts=10, max_rounds=4)
    assert first.select("chunk_file").distinct().count() == 4
    again = jobs.chunked_enrichment(spark, rows, gaz, paths, saved, parts=3)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, whole.collect()))
    looped = _rows(again)
    single = _rows(jobs.enrich_nearest(spark, rows, gaz, jobs.RunPaths.under(run_folder(spark, "one-more")),
                                       saved, stored))
    assert looped == single


def _next_job(spark):
    """The number of a job that is run now; jobs are numbered in the order of their start."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "probe")
    spark.sparkContext.parallelize([1], 1).count()
    return spark.sparkContext.statusTracker().getJobIdsForGroup(group)[0]


def test_chunk_loop_round_reads_only_its_chunk(spark, sf0001):
    """A round is a single job: the postcode list isn't read or sent out again for every chunk."""
    rows, gaz, saved, _ = _tables(spark, sf0001)
    counts = []
    for rounds in (2, 12):
        before = _next_job(spark)
        jobs.chunked_enrichment(spark, rows, gaz, jobs.RunPaths.under(run_folder(spark, "rounds")), saved, parts=20, max_rounds=rounds)
        counts.append(_next_job(spark) - before)
    assert counts[1] - counts[0] < 15


def test_one_large_chunk_is_spread_over_tasks(spark, sf0001, monkeypatch):
    """With a single commit all points are one chunk, which several tasks read and write."""
    rows, gaz, saved, _ = _tables(spark, sf0001)
    monkeypatch.setattr(jobs, "CANDIDATE_ROWS", 100, raising=False)
    one = jobs.chunked_enrichment(spark, rows, gaz, jobs.RunPaths.under(run_folder(spark, "one-chunk")), saved, parts=1)
    many = jobs.chunked_enrichment(spark, rows, gaz, jobs.RunPaths.under(run_folder(spark, "many-chunks")), saved, parts=7)
    assert one.select("chunk_file").distinct().count() == 1 and one.select(F.input_file_name()).distinct().count() > 1
    assert _rows(one) == _rows(many)
