"""Ready-made runs of the jobs and storage operations over a folder of project tables.

Each function writes its outputs into a fresh folder below the shared checkpoint folder
(``geoenrich.session.run_folder``) and returns what the job returns, read back from
those outputs.  The earlier run's state comes from the tables: ``saved_chunks`` (the
chunk files it saved) and ``result_store`` (the results table it appended to).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from geoenrich.functions.values import utc_day
from geoenrich.operators import clean, ordering, quality, replies
from geoenrich.plans import jobs, remote_jobs
from geoenrich.plans.lookups import CLASSIFY_OUTCOME_SQL, REMOTE_LOOKUP_SQL
from geoenrich.plans.nearest import CLEAN_POINTS_CTE, GAZETTEER_CTE, candidates_cte
from geoenrich.session import run_folder
from geoenrich.sources import chunks as chunk_files
from geoenrich.sources import error_log, jdbc, store
from geoenrich.sources.tables import ENRICHED_COLUMNS, POINT_ROWS_SCHEMA, read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw coordinate rows with the declared point schema."""
    raw = read_table(spark, data_dir, "coord_points")
    names = [f.split()[0] for f in POINT_ROWS_SCHEMA.split(", ")]
    return raw.select(*names)


def _paths(spark: SparkSession, name: str) -> jobs.RunPaths:
    return jobs.RunPaths.under(run_folder(spark, name))


def enrich_points_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job over the tables: new rows for clean points not yet saved."""
    return jobs.enrich_nearest(spark, _rows(spark, data_dir), read_table(spark, data_dir, "postcode_ref"),
                               _paths(spark, "enrich_points_nearest"),
                               earlier_saved=read_table(spark, data_dir, "saved_chunks"),
                               earlier_store=read_table(spark, data_dir, "result_store"))


def resume_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart after the earlier run's stop; the complete result, one row per point."""
    return jobs.resume(spark, _rows(spark, data_dir), read_table(spark, data_dir, "postcode_ref"),
                       _paths(spark, "resume_enrichment"),
                       earlier_saved=read_table(spark, data_dir, "saved_chunks"),
                       earlier_store=read_table(spark, data_dir, "result_store"))


def chunked_enrichment_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chunk-per-round enrichment of every pending point; the union of new chunks."""
    return chunked_enrichment_loop_parts(spark, data_dir).drop("chunk_id")


def chunked_enrichment_loop_parts(spark: SparkSession, data_dir: str, parts: int = 500) -> DataFrame:
    """The same loop with its number of commits as a parameter; adds each point's chunk."""
    saved = read_table(spark, data_dir, "saved_chunks")
    new = jobs.chunked_enrichment(spark, _rows(spark, data_dir), read_table(spark, data_dir, "postcode_ref"),
                                  _paths(spark, "chunked_enrichment_loop"), earlier_saved=saved, parts=parts)
    first = chunk_files.last_chunk_number(saved) + 1
    return new.select(*ENRICHED_COLUMNS, (chunk_files.chunk_number(F.col("chunk_file")) - F.lit(first)).alias("chunk_id"))


def recover_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete whichever of the earlier run's chunk files, results table and error log is behind."""
    records, _ = error_log.parse_log(read_table(spark, data_dir, "error_log_lines"))
    return jobs.recover_outputs(spark, read_table(spark, data_dir, "saved_chunks"), read_table(spark, data_dir, "result_store"),
                                records, _paths(spark, "recover_interrupted_run"))


def reporting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all saved chunks and write the quality report and top ten."""
    saved = read_table(spark, data_dir, "saved_chunks")
    return jobs.reporting(spark, saved, _paths(spark, "reporting_run"))


def run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main enrichment, then reporting over all results; the top ten postcodes."""
    return jobs.run_all(spark, _rows(spark, data_dir), read_table(spark, data_dir, "postcode_ref"),
                        _paths(spark, "run_all"),
                        earlier_saved=read_table(spark, data_dir, "saved_chunks"),
                        earlier_store=read_table(spark, data_dir, "result_store"))


def resume_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean points that no saved chunk row covers yet."""
    return jobs.pending_points(_rows(spark, data_dir), read_table(spark, data_dir, "saved_chunks"))


def split_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean points cut into the 500-part chunks of a run."""
    return ordering.split_chunks(clean.clean_points(_rows(spark, data_dir)), parts=500)


def fixed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean points cut into bulk-request batches of at most 100."""
    return ordering.fixed_batches(clean.clean_points(_rows(spark, data_dir)), size=100)


def store_append_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly enriched rows appended to the results table; the appended rows read back."""
    return append_new_results(spark, data_dir, _paths(spark, "store_append_results").store)


def append_new_results(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Append the enrichment's rows for points not yet stored -- in ``result_store`` or
    already appended at ``target`` -- to the results table at ``target``; returns the rows
    appended at ``target`` so far.  Running it again appends nothing."""
    rows = _rows(spark, data_dir)
    saved = read_table(spark, data_dir, "saved_chunks")
    existing = read_table(spark, data_dir, "result_store").select(*store.STORE_COLUMNS).unionByName(
        store.read_store(spark, target))
    enriched = jobs.nearest_as_enriched(jobs.pending_points(rows, saved),
                                        read_table(spark, data_dir, "postcode_ref"))
    store.append_store(store.new_store_rows(enriched, existing), target)
    return store.read_store(spark, target)


def db_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rows that never reached the results table, appended to it; the whole table."""
    existing = read_table(spark, data_dir, "result_store")
    saved = read_table(spark, data_dir, "saved_chunks").select(*ENRICHED_COLUMNS).distinct()
    new = saved.join(existing.select("lat", "lon").distinct(), on=["lat", "lon"], how="left_anti")
    store.validate(new)
    order = [F.col(c).asc_nulls_first() for c in ("lat", "lon", "postcode", "estado_api", "descripcion_estado")]
    target = _paths(spark, "db_append").store
    store.append_store(store.shape_for_store(new, store.next_id(existing), order), target)
    return existing.select(*store.STORE_COLUMNS).unionByName(store.read_store(spark, target))


def db_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The project's most-common-postcodes SQL over the results table."""
    return jdbc.query_table(spark, read_table(spark, data_dir, "result_store"))


def results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved chunk rows in the stored shape, numbered by chunk, then point and postcode."""
    saved = read_table(spark, data_dir, "saved_chunks")
    store.validate(saved)
    numbered = saved.withColumn("_chunk", chunk_files.chunk_number(F.col("chunk_file")))
    order = [F.col(c).asc_nulls_first() for c in ("_chunk", "lat", "lon", "postcode")]
    return store.shape_for_store(numbered, 1, order)


def compact_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All saved chunk rows consolidated into one file in a separate folder, read back."""
    target = run_folder(spark, "compact_chunks")
    return chunk_files.compact_chunks(spark, read_table(spark, data_dir, "saved_chunks"), target, files=1)


def _keyed(spark: SparkSession, table: DataFrame, copy: str | None, keys: list[str]) -> DataFrame:
    """The table from an existing sorted ``copy``, or from one made now."""
    if copy is None:
        copy = run_folder(spark, "keyed_by_" + "_".join(keys))
        store.keyed_copy(table, copy, keys)
    return spark.read.parquet(copy)


def keyed_lookup_postcode(spark: SparkSession, data_dir: str, postcodes: list[str] | None = None,
                          copy: str | None = None) -> DataFrame:
    """Stored rows of the given ``postcodes`` (by default the ten most frequent ones), served
    from a copy of the table sorted by postcode; pass ``copy`` to use one made before."""
    table = read_table(spark, data_dir, "result_store")
    wanted = postcodes or [r["postcode"] for r in quality.top_values(table, "postcode", k=10).collect()]
    return _keyed(spark, table, copy, ["postcode"]).filter(F.col("postcode").isin(wanted))


def keyed_lookup_coordinates(spark: SparkSession, data_dir: str, points: list[tuple[float, float]] | None = None,
                             copy: str | None = None) -> DataFrame:
    """Stored rows of the given ``(lat, lon)`` points (by default the ten most often stored
    ones), served from a copy of the table sorted by them; pass ``copy`` to use one made before."""
    table = read_table(spark, data_dir, "result_store")
    if points is None:
        counts = table.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
        points = [(r["lat"], r["lon"]) for r in counts.orderBy(F.col("n").desc(), "lat", "lon").limit(10).collect()]
    return lookup_points(_keyed(spark, table, copy, ["lat", "lon"]), points)


def lookup_points(table: DataFrame, pairs: list[tuple[float, float]]) -> DataFrame:
    """Rows whose ``(lat, lon)`` equals one of ``pairs`` exactly; the filter is pushed into
    the scan, where sorted files are skipped by their min/max statistics."""
    cond = F.lit(False)
    for lat, lon in pairs:
        cond = cond | ((F.col("lat") == F.lit(lat)) & (F.col("lon") == F.lit(lon)))
    return table.filter(cond)


def retry_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved failures looked up again from the logged replies; rows after replacement."""
    saved = read_table(spark, data_dir, "saved_chunks")
    log = read_table(spark, data_dir, "lookup_replies")
    return jobs.retry_failed(spark, saved, log, _paths(spark, "retry_failed_lookups"))


def upsert_store_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged lookup outcomes merged into the results table; the whole merged table."""
    source = replies.remote_outcomes(read_table(spark, data_dir, "lookup_replies"))
    target = _paths(spark, "upsert_store_results").store
    return jobs.upsert_store(spark, read_table(spark, data_dir, "result_store"), source, target)


def error_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error records of the logged replies appended as JSON Lines; read back."""
    records = replies.error_records(read_table(spark, data_dir, "lookup_replies"))
    path = _paths(spark, "error_log").errors
    records.write.mode("append").json(path)
    return spark.read.schema("request_id bigint, lat double, lon double, error string, timestamp double").json(path)


def enrich_points_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-mode main job with the logged replies standing in for the service."""
    return remote_jobs.enrich_remote(spark, _rows(spark, data_dir), _paths(spark, "enrich_points_remote"),
                         earlier_saved=read_table(spark, data_dir, "saved_chunks"),
                         earlier_store=read_table(spark, data_dir, "result_store"),
                         reply_log=read_table(spark, data_dir, "lookup_replies"))


def enrich_service_resumable(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """Service mode stopped after half of its chunks and started again, with the logged replies
    playing the service.  Adds the number of requests that each point took in both runs."""
    saved, log = read_table(spark, data_dir, "saved_chunks"), read_table(spark, data_dir, "lookup_replies")
    paths = _paths(spark, "enrich_service_resumable")
    answered = _rows(spark, data_dir).join(log.select("lat", "lon").distinct(), ["lat", "lon"], "left_semi").checkpoint()
    for max_chunks in (parts // 2, None):
        remote_jobs.enrich_service(spark, answered, paths, recorded=log, earlier_saved=saved, parts=parts, max_chunks=max_chunks)
    requests = remote_jobs.stored_replies(spark, paths.replies).groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("int").alias("n_requests"))
    return chunk_files.read_chunks(spark, paths.chunks).select(*ENRICHED_COLUMNS).join(requests, ["lat", "lon"])


def refresh_stored_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results table matched again with the postcode list, and what that changes."""
    return jobs.refresh_store(spark, read_table(spark, data_dir, "result_store"), read_table(spark, data_dir, "postcode_ref"),
                              f"{run_folder(spark, 'refresh_stored_postcodes')}/store")


def ingest_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw error-log lines parsed into records; broken lines written to a quarantine."""
    records, quarantine = error_log.parse_log(read_table(spark, data_dir, "error_log_lines"))
    quarantine.write.mode("overwrite").parquet(run_folder(spark, "error_log_quarantine"))
    return records


def error_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily logged errors by kind, with the distinct points among them."""
    records, _ = error_log.parse_log(read_table(spark, data_dir, "error_log_lines"))
    point = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("lat", "lon"))
    return (records.groupBy(utc_day(F.col("logged_at")).alias("day"),
                            error_log.error_kind(F.col("error")).alias("kind"))
            .agg(F.count(F.lit(1)).alias("n_errors"), F.count_distinct(point).alias("n_points")))


def enrich_points_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-mode main job with the logged bulk replies standing in for the service:
    every point of the logged requests, one row each, saved as chunks and table rows."""
    log = read_table(spark, data_dir, "bulk_replies")
    return remote_jobs.enrich_bulk(spark, remote_jobs.bulk_request_points(log),
                                   _paths(spark, "enrich_points_bulk"), bulk_log=log)


# Reference SQL (DuckDB) stating what the runs above return, used by the tests.  Columns
# holding the run's own time (created_at) are left out.



_ENRICHED_SELECT = """
SELECT p.lat, p.lon, b.b.postcode AS postcode, b.b.admin_district AS admin_district, b.b.region AS region,
       b.b.latitude AS latitude, b.b.longitude AS longitude, 200::BIGINT AS estado_api,
       CASE WHEN b.b IS NULL THEN 'OK' ELSE 'ok' END AS descripcion_estado"""

RESUME_PENDING_SQL = f"""
WITH {CLEAN_POINTS_CTE}
SELECT lat, lon FROM clean c WHERE NOT EXISTS (SELECT 1 FROM saved_chunks s WHERE s.lat = c.lat AND s.lon = c.lon)
"""

ENRICH_POINTS_NEAREST_SQL = f"""
WITH {CLEAN_POINTS_CTE},
pend AS (SELECT lat, lon FROM clean c WHERE NOT EXISTS (SELECT 1 FROM saved_chunks s WHERE s.lat = c.lat AND s.lon = c.lon)),
{GAZETTEER_CTE}, {candidates_cte("pend")}
{_ENRICHED_SELECT}
FROM pend p LEFT JOIN best b USING (lat, lon)
"""

SPLIT_CHUNKS_SQL = f"""
WITH {CLEAN_POINTS_CTE},
n AS (SELECT lat, lon, row_number() OVER (ORDER BY lat, lon) AS k, COUNT(*) OVER () AS total FROM clean)
SELECT lat, lon, ((k - 1) // greatest(1, total // 500))::BIGINT AS chunk_id FROM n
"""

FIXED_BATCHES_SQL = f"""
WITH {CLEAN_POINTS_CTE},
n AS (SELECT lat, lon, row_number() OVER (ORDER BY lat, lon) AS k FROM clean)
SELECT ((k - 1) // 100)::BIGINT AS batch_id, COUNT(*)::INTEGER AS n_points,
       list({{'latitude': lat, 'longitude': lon}} ORDER BY k) AS geolocations
FROM n GROUP BY 1
"""

RESUME_ENRICHMENT_SQL = f"""
WITH saved AS (SELECT DISTINCT * FROM saved_chunks),
latest AS (SELECT * EXCLUDE (chunk_file) FROM saved QUALIFY row_number() OVER (
             PARTITION BY lat, lon ORDER BY regexp_extract(chunk_file, '(\\d+)\\D*$', 1)::BIGINT DESC,
             postcode DESC, admin_district DESC, region DESC, latitude DESC, longitude DESC,
             estado_api DESC, descripcion_estado DESC) = 1),
{CLEAN_POINTS_CTE},
pend AS (SELECT lat, lon FROM clean c WHERE NOT EXISTS (SELECT 1 FROM saved_chunks s WHERE s.lat = c.lat AND s.lon = c.lon)),
{GAZETTEER_CTE}, {candidates_cte("pend")}
SELECT lat, lon, postcode, admin_district, region, latitude, longitude, estado_api, descripcion_estado FROM latest
UNION ALL
{_ENRICHED_SELECT}
FROM pend p LEFT JOIN best b USING (lat, lon)
"""

RUN_ALL_SQL = f"""
WITH {CLEAN_POINTS_CTE},
pend AS (SELECT lat, lon FROM clean c WHERE NOT EXISTS (SELECT 1 FROM saved_chunks s WHERE s.lat = c.lat AND s.lon = c.lon)),
{GAZETTEER_CTE}, {candidates_cte("pend")},
allrows AS (SELECT postcode FROM saved_chunks UNION ALL SELECT b.b.postcode FROM pend p LEFT JOIN best b USING (lat, lon))
SELECT postcode, COUNT(*) AS frecuencia FROM allrows WHERE postcode IS NOT NULL
GROUP BY postcode ORDER BY frecuencia DESC, postcode LIMIT 10
"""

DB_QUERY_SQL = """
SELECT postcode, COUNT(*) AS frecuencia FROM result_store WHERE postcode IS NOT NULL
GROUP BY postcode ORDER BY frecuencia DESC, postcode LIMIT 10
"""

COMPACT_CHUNKS_SQL = """
SELECT lat, lon, postcode, admin_district, region, latitude, longitude, estado_api, descripcion_estado
FROM saved_chunks
"""

STORE_APPEND_RESULTS_SQL = f"""
WITH {CLEAN_POINTS_CTE},
pend AS (SELECT lat, lon FROM clean c WHERE NOT EXISTS (SELECT 1 FROM saved_chunks s WHERE s.lat = c.lat AND s.lon = c.lon)),
{GAZETTEER_CTE}, {candidates_cte("pend")},
e AS ({_ENRICHED_SELECT} FROM pend p LEFT JOIN best b USING (lat, lon)),
f AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM result_store r WHERE r.lat = e.lat AND r.lon = e.lon))
SELECT (SELECT coalesce(MAX(id), 0) FROM result_store) + row_number() OVER (ORDER BY lat, lon) AS id,
       lat, lon, postcode, admin_district, region, latitude AS result_lat, longitude AS result_lon,
       estado_api, descripcion_estado
FROM f
"""

DB_APPEND_SQL = """
WITH s AS (SELECT DISTINCT lat, lon, postcode, admin_district, region, latitude, longitude, estado_api,
                  descripcion_estado FROM saved_chunks),
f AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM result_store r WHERE r.lat = s.lat AND r.lon = s.lon))
SELECT id, lat, lon, postcode, admin_district, region, result_lat, result_lon, estado_api, descripcion_estado
FROM result_store
UNION ALL
SELECT (SELECT coalesce(MAX(id), 0) FROM result_store) + row_number() OVER (
         ORDER BY lat NULLS FIRST, lon NULLS FIRST, postcode NULLS FIRST, estado_api NULLS FIRST,
                  descripcion_estado NULLS FIRST) AS id,
       lat, lon, postcode, admin_district, region, latitude, longitude, estado_api, descripcion_estado
FROM f
"""

RESULTS_TABLE_SQL = """
SELECT row_number() OVER (ORDER BY regexp_extract(chunk_file, '(\\d+)\\D*$', 1)::BIGINT NULLS FIRST,
                          lat NULLS FIRST, lon NULLS FIRST, postcode NULLS FIRST) AS id,
       lat, lon, postcode, admin_district, region, latitude AS result_lat, longitude AS result_lon,
       estado_api, descripcion_estado
FROM saved_chunks
"""


ENRICH_POINTS_REMOTE_SQL = f"""
WITH x AS ({REMOTE_LOOKUP_SQL}), {CLEAN_POINTS_CTE}
SELECT x.* FROM x JOIN clean USING (lat, lon)
WHERE NOT EXISTS (SELECT 1 FROM saved_chunks s WHERE s.lat = x.lat AND s.lon = x.lon)
"""

RETRY_FAILED_LOOKUPS_SQL = f"""
WITH x AS ({REMOTE_LOOKUP_SQL}),
good AS (SELECT * FROM x WHERE estado_api NOT IN (-1, -2, 0)),
s AS (SELECT DISTINCT lat, lon, postcode, admin_district, region, latitude, longitude, estado_api, descripcion_estado
      FROM saved_chunks),
r AS (SELECT s.lat, s.lon,
             CASE WHEN s.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.postcode ELSE s.postcode END AS postcode,
             CASE WHEN s.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.admin_district ELSE s.admin_district END AS admin_district,
             CASE WHEN s.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.region ELSE s.region END AS region,
             CASE WHEN s.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.latitude ELSE s.latitude END AS latitude,
             CASE WHEN s.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.longitude ELSE s.longitude END AS longitude,
             CASE WHEN s.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.estado_api ELSE s.estado_api END AS estado_api,
             CASE WHEN s.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.descripcion_estado ELSE s.descripcion_estado END AS descripcion_estado
      FROM s LEFT JOIN good g ON s.lat = g.lat AND s.lon = g.lon)
SELECT DISTINCT * FROM r
"""

UPSERT_STORE_RESULTS_SQL = f"""
WITH x AS ({REMOTE_LOOKUP_SQL}),
good AS (SELECT * FROM x WHERE estado_api NOT IN (-1, -2, 0)),
upd AS (SELECT r.id, r.lat, r.lon,
               CASE WHEN r.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.postcode ELSE r.postcode END AS postcode,
               CASE WHEN r.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.admin_district ELSE r.admin_district END AS admin_district,
               CASE WHEN r.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.region ELSE r.region END AS region,
               CASE WHEN r.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.latitude ELSE r.result_lat END AS result_lat,
               CASE WHEN r.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.longitude ELSE r.result_lon END AS result_lon,
               CASE WHEN r.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.estado_api ELSE r.estado_api END AS estado_api,
               CASE WHEN r.estado_api IN (-1, -2, 0) AND g.estado_api IS NOT NULL THEN g.descripcion_estado ELSE r.descripcion_estado END AS descripcion_estado
        FROM result_store r LEFT JOIN good g ON r.lat = g.lat AND r.lon = g.lon),
ins AS (SELECT (SELECT MAX(id) FROM result_store) + row_number() OVER (ORDER BY lat, lon) AS id, lat, lon, postcode,
               admin_district, region, latitude AS result_lat, longitude AS result_lon, estado_api, descripcion_estado
        FROM x WHERE NOT EXISTS (SELECT 1 FROM result_store r WHERE r.lat = x.lat AND r.lon = x.lon))
SELECT * FROM upd UNION ALL SELECT * FROM ins
"""

ERROR_LOG_SQL = f"""
WITH c AS ({CLASSIFY_OUTCOME_SQL}), r AS (SELECT DISTINCT ON (request_id) request_id, lat, lon FROM lookup_replies)
SELECT c.request_id, r.lat, r.lon, c.error FROM c JOIN r USING (request_id) WHERE c.error IS NOT NULL
"""

KEYED_LOOKUP_POSTCODE_SQL = """
WITH top AS (SELECT postcode FROM result_store WHERE postcode IS NOT NULL GROUP BY postcode
             ORDER BY COUNT(*) DESC, postcode LIMIT 10)
SELECT id, lat, lon, postcode, admin_district, region, result_lat, result_lon, estado_api, descripcion_estado, created_at
FROM result_store WHERE postcode IN (SELECT postcode FROM top)
"""

KEYED_LOOKUP_COORDINATES_SQL = """
WITH top AS (SELECT lat, lon FROM result_store GROUP BY lat, lon ORDER BY COUNT(*) DESC, lat, lon LIMIT 10)
SELECT id, lat, lon, postcode, admin_district, region, result_lat, result_lon, estado_api, descripcion_estado, created_at
FROM result_store WHERE (lat, lon) IN (SELECT (lat, lon) FROM top)
"""

RECOVER_INTERRUPTED_RUN_SQL = """
WITH s AS (SELECT DISTINCT lat, lon, postcode, admin_district, region, latitude, longitude, estado_api, descripcion_estado FROM saved_chunks),
t AS (SELECT DISTINCT lat, lon, postcode, admin_district, region, result_lat, result_lon, estado_api, descripcion_estado FROM result_store),
objects AS (SELECT unnest(regexp_extract_all(line, '\\{[^{}]*\\}')) AS o, regexp_replace(line, '\\{[^{}]*\\}', '', 'g') AS rest FROM error_log_lines),
logged AS (SELECT DISTINCT try_cast(regexp_extract(o, '"lat": *([^,}]+)', 1) AS DOUBLE) AS lat,
                  try_cast(regexp_extract(o, '"lon": *([^,}]+)', 1) AS DOUBLE) AS lon FROM objects WHERE trim(rest) = ''),
both_ AS (SELECT lat, lon, postcode FROM s UNION ALL SELECT lat, lon, postcode FROM t),
missed AS (SELECT lat, lon FROM both_ GROUP BY lat, lon HAVING COUNT(postcode) = 0)
SELECT 'store' AS target, lat, lon, COUNT(*) AS n_added FROM s ANTI JOIN t USING (lat, lon) GROUP BY lat, lon
UNION ALL SELECT 'chunks', lat, lon, COUNT(*) FROM t ANTI JOIN s USING (lat, lon) GROUP BY lat, lon
UNION ALL SELECT 'log', lat, lon, 1 FROM missed ANTI JOIN logged USING (lat, lon)
"""

REFRESH_STORED_POSTCODES_SQL = f"""
WITH pts AS (SELECT DISTINCT lat, lon FROM result_store), {GAZETTEER_CTE}, {candidates_cte("pts")}
SELECT r.id, r.lat, r.lon, b.b.postcode AS postcode, b.b.admin_district AS admin_district, b.b.region AS region,
       b.b.latitude AS result_lat, b.b.longitude AS result_lon, 200::BIGINT AS estado_api,
       CASE WHEN b.b IS NULL THEN 'OK' ELSE 'ok' END AS descripcion_estado, r.created_at,
       CASE WHEN b.b.postcode IS NOT DISTINCT FROM r.postcode THEN 'same' WHEN r.postcode IS NULL THEN 'gained'
            WHEN b.b.postcode IS NULL THEN 'lost' ELSE 'changed' END AS change
FROM result_store r LEFT JOIN best b USING (lat, lon)
"""
