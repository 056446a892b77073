"""Jobs and storage operations against their DuckDB statements."""

import pytest

from geoenrich.plans import runs
from tests.oracle import assert_same

CASES = [
    (runs.resume_pending, runs.RESUME_PENDING_SQL),
    (runs.enrich_points_nearest, runs.ENRICH_POINTS_NEAREST_SQL),
    (runs.split_chunks, runs.SPLIT_CHUNKS_SQL),
    (runs.resume_enrichment, runs.RESUME_ENRICHMENT_SQL),
    (runs.run_all, runs.RUN_ALL_SQL),
    (runs.db_query, runs.DB_QUERY_SQL),
    (runs.compact_chunks, runs.COMPACT_CHUNKS_SQL),
    (runs.store_append_results, runs.STORE_APPEND_RESULTS_SQL),
    (runs.db_append, runs.DB_APPEND_SQL),
    (runs.results_table, runs.RESULTS_TABLE_SQL),
    (runs.enrich_points_remote, runs.ENRICH_POINTS_REMOTE_SQL),
    (runs.retry_failed_lookups, runs.RETRY_FAILED_LOOKUPS_SQL),
    (runs.upsert_store_results, runs.UPSERT_STORE_RESULTS_SQL),
    (runs.keyed_lookup_postcode, runs.KEYED_LOOKUP_POSTCODE_SQL),
    (runs.keyed_lookup_coordinates, runs.KEYED_LOOKUP_COORDINATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    out = query(spark, sf001)
    if "created_at" in out.columns and "created_at" not in sql:
        out = out.drop("created_at")
    assert_same(out, sql, sf001)


def test_error_log_records(spark, sf001):
    out = runs.error_log_records(spark, sf001)
    assert out.filter("timestamp < 1767225600").count() == 0
    assert_same(out.drop("timestamp"), runs.ERROR_LOG_SQL, sf001)


def test_fixed_batches(spark, sf001):
    from tests.oracle import duckdb_frame
    got = {r["batch_id"]: r for r in runs.fixed_batches(spark, sf001).collect()}
    want = duckdb_frame(runs.FIXED_BATCHES_SQL, sf001)
    assert len(got) == len(want)
    for rec in want.itertuples(index=False):
        row = got[rec.batch_id]
        assert row["n_points"] == rec.n_points
        assert [(p["latitude"], p["longitude"]) for p in row["geolocations"]] == \
            [(p["latitude"], p["longitude"]) for p in rec.geolocations]


def _formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_keyed_lookup_pushes_its_filter_into_the_scan(spark, sf001):
    plan = _formatted_plan(runs.keyed_lookup_postcode(spark, sf001))
    assert "PushedFilters: [In(postcode, [" in plan
    plan = _formatted_plan(runs.keyed_lookup_coordinates(spark, sf001))
    assert "PushedFilters: [" in plan and "lat" in plan.split("PushedFilters: [")[1].split("]")[0]
