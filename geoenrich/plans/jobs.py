"""End-to-end jobs: enrich, resume, save, report.

Outputs of a run live under one folder (``RunPaths``): chunk files, the results table
and the error log.  Each job is safe to rerun: it reads what is already saved, skips
those points by an anti join on ``(lat, lon)``, and only appends.  Intermediate results
are cut from their lineage by writing them (chunk files) or by checkpointing into the
shared checkpoint folder, so a lost executor never forces the whole plan to rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions import replies as R
from geoenrich.functions.geo import UK_BOX, BoundingBox
from geoenrich.functions.values import epoch_seconds
from geoenrich.operators import clean, ordering, quality, spatial
from geoenrich.operators.replies import remote_outcomes
from geoenrich.session import checkpoint_root, run_folder
from geoenrich.sources import chunks as chunk_files
from geoenrich.sources import csv_io, error_log, store
from geoenrich.sources.tables import ENRICHED_COLUMNS, ENRICHED_SCHEMA, STORE_COLUMNS

#: The quality report's columns of enriched rows.
REPORTED_COLUMNS = ["postcode", "admin_district", "region", "latitude", "longitude",
                    "estado_api", "descripcion_estado"]

#: Most points of a cell that share one stored row of candidates.
SHARED_ROWS = 10_000

#: Rows of candidates in a file, so that several tasks work on a large chunk.
CANDIDATE_ROWS = 4_000


@dataclass(frozen=True)
class RunPaths:
    """Where a run's outputs go."""

    chunks: str
    store: str
    errors: str
    reports: str
    replies: str

    @staticmethod
    def under(folder: str) -> "RunPaths":
        base = folder.rstrip("/")
        return RunPaths(chunks=f"{base}/chunks", store=f"{base}/store", errors=f"{base}/errors",
                        reports=f"{base}/reports", replies=f"{base}/replies")


def _union(frames: list[DataFrame | None]) -> DataFrame:
    present = [f for f in frames if f is not None]
    return clean.union_by_name(present)


def saved_rows(spark: SparkSession, paths: RunPaths, earlier: DataFrame | None = None) -> DataFrame:
    """Every saved chunk row (with ``chunk_file``): ``earlier`` rows plus the run's chunk files."""
    found = chunk_files.read_chunks(spark, paths.chunks)
    if earlier is None:
        return found
    return _union([earlier.select("chunk_file", *ENRICHED_COLUMNS), found])


def stored_rows(spark: SparkSession, paths: RunPaths, earlier: DataFrame | None = None) -> DataFrame:
    """Every results-table row: ``earlier`` rows plus those appended under ``paths.store``."""
    found = store.read_store(spark, paths.store)
    if earlier is None:
        return found
    return _union([earlier.select(*STORE_COLUMNS), found])


def pending_points(rows: DataFrame, saved: DataFrame, box: BoundingBox = UK_BOX) -> DataFrame:
    """Clean points with no saved row (a saved failure counts as done)."""
    done = saved.select("lat", "lon").distinct()
    return clean.clean_points(rows, box).join(done, on=["lat", "lon"], how="left_anti")


def nearest_as_enriched(points: DataFrame, gazetteer: DataFrame, radius_m: float = 100.0,
                        index: spatial.CellIndex | None = None) -> DataFrame:
    """Distinct points enriched by the nearest-postcode search, in the saved row shape:
    status 200 everywhere, 'ok' when matched and 'OK' when not."""
    return as_enriched(spatial.nearest_postcode(points, gazetteer, radius_m, index=index,
                                                distinct_points=True))


def as_enriched(matched: DataFrame) -> DataFrame:
    """Nearest-postcode matches in the saved row shape ('ok' when matched, 'OK' when not);
    ``chunk_id`` and ``_position`` columns are kept when present."""
    found = F.col("postcode").isNotNull()
    extra = [c for c in ("chunk_id", "_position") if c in matched.columns]
    return matched.select(
        "lat", "lon", "postcode", "admin_district", "region", "latitude", "longitude",
        F.lit(R.OK_CODE).cast("bigint").alias("estado_api"),
        F.when(found, F.lit(R.OK_TEXT)).otherwise(F.lit(R.NO_RESULT_TEXT)).alias("descripcion_estado"),
        *extra)


def no_result_records(enriched: DataFrame, every: bool = False) -> DataFrame:
    """Error-log records for enriched rows without a match, or for ``every`` given row."""
    return enriched.filter(F.lit(every) | (F.col("descripcion_estado") != F.lit(R.OK_TEXT))).select(
        "lat", "lon",
        F.when(F.col("estado_api").isin(list(R.FAILURE_CODES)), F.col("descripcion_estado"))
        .otherwise(F.lit(R.NO_RESULT_ERROR)).alias("error"),
        epoch_seconds(F.current_timestamp()).alias("timestamp"))


def save_new_rows(spark: SparkSession, enriched: DataFrame, paths: RunPaths, saved: DataFrame,
                  existing_store: DataFrame, parts: int = 500,
                  records: DataFrame | None = None) -> DataFrame:
    """Save newly enriched rows: chunk files, results-table rows and error-log lines.

    Rows are cut into chunks as ``split_chunks`` does (which checkpoints them, cutting the
    lineage of the enrichment) unless they already carry ``chunk_id``, and the chunks are
    numbered after the last saved chunk.  The chunk files,
    the results-table rows and the error-log lines (``records`` when given, else one per
    unmatched row) are all written from that one materialised copy.  Returns the new rows.
    """
    store.validate(enriched)          # a row that the table refuses must stop the job before any write
    base = chunk_files.last_chunk_number(saved) + 1
    chunked = enriched if "chunk_id" in enriched.columns else ordering.split_chunks(enriched, parts)
    named = chunked.withColumn("chunk_file", chunk_files.chunk_name(F.col("chunk_id") + F.lit(base)))
    chunk_files.write_chunks(named, paths.chunks)
    rows = named.select(*ENRICHED_COLUMNS)
    numbered = "_position" in named.columns
    candidates = named.select(*ENRICHED_COLUMNS, "_position") if numbered else rows
    store.append_store(store.new_store_rows(candidates, existing_store,
                                            number="_position" if numbered else None), paths.store)
    error_log.append_records(records if records is not None else no_result_records(rows), paths.errors)
    return rows


def save_chunk(spark: SparkSession, enriched: DataFrame, records: DataFrame, paths: RunPaths, number: int, first_id: int,
               stored: DataFrame) -> int:
    """Save ``enriched`` rows as chunk ``number``, in the results table with ids from ``first_id``
    (but for ``stored`` points) and ``records`` in the error log.  Returns the next free id.

    Nothing that was saved before is read, so a chunk costs the same however many there are.
    """
    store.validate(enriched)
    chunk_files.write_chunks(enriched.withColumn("chunk_file", chunk_files.chunk_name(F.lit(number))), paths.chunks)
    fresh = store.shape_for_store(enriched.join(stored, ["lat", "lon"], "left_anti"), first_id, ["lat", "lon"])
    store.append_store(fresh, paths.store)
    error_log.append_records(records, paths.errors)
    return first_id + fresh.count()


def complete_outputs(spark: SparkSession, paths: RunPaths, existing_store: DataFrame, records: DataFrame | None = None) -> None:
    """Bring the results table and the error log up to the run's own chunk files.

    A run that died between its writes left chunk files whose points the other two lack.
    Only missing points are appended, so on complete outputs this writes nothing.  Error lines
    come from ``records`` where given, else from the saved rows.
    """
    rows = chunk_files.read_chunks(spark, paths.chunks).select(*ENRICHED_COLUMNS).distinct()
    if rows.isEmpty():
        return
    missing = rows.join(existing_store.select("lat", "lon").distinct(), ["lat", "lon"], "left_anti")
    if not missing.isEmpty():
        store.append_store(store.new_store_rows(missing, existing_store), paths.store)
    logged = error_log.read_records(spark, paths.errors).select("lat", "lon").distinct()
    lines = no_result_records(rows) if records is None else records.join(rows, ["lat", "lon"], "left_semi")
    unlogged = lines.join(logged, ["lat", "lon"], "left_anti")
    if not unlogged.isEmpty():
        error_log.append_records(unlogged, paths.errors)


def enrich_nearest(spark: SparkSession, rows: DataFrame, gazetteer: DataFrame, paths: RunPaths,
                   earlier_saved: DataFrame | None = None, earlier_store: DataFrame | None = None,
                   radius_m: float = 100.0, parts: int = 500) -> DataFrame:
    """The main job: enrich every clean point not yet saved with its nearest postcode.

    ``rows`` are raw coordinate rows read with a declared schema.  Points already saved
    (in ``earlier_saved`` or in the run's chunk folder) are skipped.  New rows are saved as
    chunk files, appended to the results table (skipping stored points) and logged to the
    error log when unmatched.  Returns the new rows.  A rerun first completes what a run
    that died between these writes left undone, and otherwise finds nothing to do.
    """
    complete_outputs(spark, paths, stored_rows(spark, paths, earlier_store))
    saved = saved_rows(spark, paths, earlier_saved)
    existing_store = stored_rows(spark, paths, earlier_store)
    checkpoint_root(spark)
    # Materialise the pending points once: the emptiness check and the enrichment then
    # share one scan of the raw rows, and the enrichment's lineage starts here.
    pending = pending_points(rows, saved).checkpoint(eager=True)
    if pending.isEmpty():
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    # Chunk the points before the search (numbering needs only the coordinates), then
    # materialise the enriched rows once for the three sinks.
    chunked = ordering.split_chunks(pending, parts, number="_position")
    matched = spatial.nearest_postcode(chunked, gazetteer, radius_m, distinct_points=True)
    enriched = as_enriched(matched).checkpoint(eager=True)
    return save_new_rows(spark, enriched, paths, saved, existing_store, parts)


def recover_outputs(spark: SparkSession, saved: DataFrame, existing_store: DataFrame, logged: DataFrame,
                    paths: RunPaths) -> DataFrame:
    """Complete chunk files, results table and error log from one another after a run died.

    A point that one of ``saved`` chunk rows and ``existing_store`` lacks gets there every
    different row that the other has for it; a point without a postcode anywhere gets an
    error line unless ``logged`` has its coordinates.  All rows are validated before the
    first write, and what is there stays as it is.  Returns ``target, lat, lon, n_added`` for
    every point that got something; on complete outputs nothing is written.
    """
    checkpoint_root(spark)
    point = ["lat", "lon"]
    in_chunks = saved.select(*ENRICHED_COLUMNS).distinct()
    in_store = existing_store.withColumnsRenamed({"result_lat": "latitude", "result_lon": "longitude"}).select(
        *ENRICHED_COLUMNS).distinct()
    to_store = in_chunks.join(in_store.select(*point).distinct(), point, "left_anti").checkpoint()
    to_chunks = in_store.join(in_chunks.select(*point).distinct(), point, "left_anti").checkpoint()
    unmatched = in_chunks.union(in_store).groupBy(*point).agg(
        F.count("postcode").alias("_matches"), F.max("estado_api").alias("estado_api"),
        F.max("descripcion_estado").alias("descripcion_estado")).where("_matches = 0")
    to_log = no_result_records(unmatched, every=True).join(
        logged.select(*point).distinct(), point, "left_anti").checkpoint()
    store.validate(to_store.unionByName(to_chunks))
    if not to_chunks.isEmpty():
        name = chunk_files.chunk_name(F.lit(chunk_files.last_chunk_number(saved) + 1))
        chunk_files.write_chunks(to_chunks.withColumn("chunk_file", name), paths.chunks)
    if not to_store.isEmpty():
        order = [F.col(c).asc_nulls_first() for c in ("lat", "lon", "postcode", "estado_api", "descripcion_estado")]
        store.append_store(store.shape_for_store(to_store, store.next_id(existing_store), order), paths.store)
    if not to_log.isEmpty():
        error_log.append_records(to_log, paths.errors)
    added = [rows.groupBy(*point).agg(F.count(F.lit(1)).alias("n_added")).select(F.lit(target).alias("target"), *point, "n_added")
             for target, rows in (("store", to_store), ("chunks", to_chunks), ("log", to_log))]
    return added[0].union(added[1]).union(added[2])


def latest_saved_per_point(saved: DataFrame) -> DataFrame:
    """One saved row per point: the one from the chunk with the largest number."""
    number = chunk_files.chunk_number(F.col("chunk_file"))
    payload = [c for c in ENRICHED_COLUMNS if c not in ("lat", "lon")]
    best = F.max(F.struct(number.alias("_n"), *[F.col(c) for c in payload])).alias("_b")
    return (saved.groupBy("lat", "lon").agg(best)
            .select("lat", "lon", *[F.col(f"_b.{c}").alias(c) for c in payload]))


def resume(spark: SparkSession, rows: DataFrame, gazetteer: DataFrame, paths: RunPaths,
           earlier_saved: DataFrame | None = None, earlier_store: DataFrame | None = None,
           radius_m: float = 100.0, parts: int = 500) -> DataFrame:
    """Restart after a stop and return the complete result, one row per point.

    Saved points keep their saved values (the largest chunk number wins); only the
    others are enriched and appended as new chunks.  Rows missing from the results table
    are appended to it.  A rerun after completion writes nothing.
    """
    enrich_nearest(spark, rows, gazetteer, paths, earlier_saved, earlier_store, radius_m, parts)
    complete = latest_saved_per_point(saved_rows(spark, paths, earlier_saved))
    existing_store = stored_rows(spark, paths, earlier_store)
    missing = complete.join(existing_store.select("lat", "lon").distinct(), ["lat", "lon"], "left_anti")
    if not missing.isEmpty():
        store.append_store(store.new_store_rows(complete, existing_store), paths.store)
    return latest_saved_per_point(saved_rows(spark, paths, earlier_saved))


def _uncommitted_chunks(spark: SparkSession, staging: str, chunks: str) -> list[int]:
    """Numbers of the staged chunks without a chunk file; none if nothing is staged."""
    try:
        staged = spark.read.parquet(staging).select("chunk_number").distinct()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    committed = chunk_files.read_chunks(spark, chunks).select(
        chunk_files.chunk_number(F.col("chunk_file")).alias("chunk_number")).distinct()
    return sorted(r[0] for r in staged.join(committed, "chunk_number", "left_anti").collect())


def _stage_candidates(points: DataFrame, index: spatial.CellIndex, folder: str) -> None:
    """Write ``points`` with the candidate postcodes of their cells, in one folder per ``chunk_number``.

    Points of a chunk that share a cell share one row and its candidates, at most ``SHARED_ROWS`` of them.
    """
    run = F.floor(F.monotonically_increasing_id() / SHARED_ROWS)
    shared = (spatial.with_cell(points.withColumn("_run", run), index).groupBy("chunk_number", "_cy", "_cx", "_run")
              .agg(F.collect_list(F.struct("lat", "lon")).alias("_points")))
    (spatial.join_cells(shared, index).select("chunk_number", "_points", "_candidates")
     .hint("rebalance", "chunk_number").write.option("maxRecordsPerFile", CANDIDATE_ROWS).partitionBy("chunk_number").parquet(folder))


def chunked_enrichment(spark: SparkSession, rows: DataFrame, gazetteer: DataFrame, paths: RunPaths,
                       earlier_saved: DataFrame | None = None, radius_m: float = 100.0,
                       parts: int = 500, max_rounds: int | None = None) -> DataFrame:
    """Enrich pending points one chunk per round, committing each chunk file before the next.

    The pending points are cut into about ``parts`` chunks once and staged as a table
    partitioned by chunk.  Before the first round the postcode list is looked up once for all
    chunks that are left, which stores each point's candidates beside it.  A round reads only its
    own chunk's folder, finds the nearest candidates and writes only its own chunk folder, so it
    costs the same however many chunks and postcodes exist.  A stop loses at most the chunk in flight; a restart keeps the cut
    made at the start and carries on with the chunks that have no file yet.  ``max_rounds``
    stops early (for a planned pause).  Returns the rows of all chunk files written by the
    loop so far, with their ``chunk_file``.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    staging = f"{paths.chunks.rstrip('/')}_staging"
    todo = _uncommitted_chunks(spark, staging, paths.chunks)
    if not todo:
        saved = saved_rows(spark, paths, earlier_saved)
        checkpoint_root(spark)
        pending = pending_points(rows, saved).checkpoint()
        if not pending.isEmpty():
            number = F.col("chunk_id") + F.lit(chunk_files.last_chunk_number(saved) + 1)
            (ordering.split_chunks(pending, parts).select("lat", "lon", number.alias("chunk_number"))
             .write.mode("append").partitionBy("chunk_number").parquet(staging))
            todo = _uncommitted_chunks(spark, staging, paths.chunks)
    if todo:
        index, todo = spatial.build_index(gazetteer, radius_m), todo[:max_rounds]
        candidates = run_folder(spark, "chunk_candidates")
        _stage_candidates(spark.read.parquet(staging).where(F.col("chunk_number").isin(todo)), index, candidates)
        # The plan is built once; each round only adds a partition filter, which prunes
        # the scan to that chunk's folder.
        staged = spark.read.parquet(candidates).select("chunk_number", F.explode("_points").alias("_point"), "_candidates")
        scored = as_enriched(spatial.best_candidate(staged.select("chunk_number", "_point.*", "_candidates"), index).withColumnRenamed(
            "chunk_number", "chunk_id"))
        for number in todo:
            target = f"{paths.chunks.rstrip('/')}/chunk_file=chunk_{number}.csv"
            (scored.filter(F.col("chunk_id") == F.lit(number)).select(*ENRICHED_COLUMNS)
             .write.mode("overwrite").options(**chunk_files.CSV_OPTIONS).csv(target))
    return chunk_files.read_chunks(spark, paths.chunks)


def reporting(spark: SparkSession, saved: DataFrame, paths: RunPaths, files: int | None = None) -> DataFrame:
    """Consolidate saved chunk rows into their own folder, then write the quality report
    of the seven enriched columns and the ten most frequent postcodes as CSV with header.

    The chunk files are only read.  Returns the quality report.
    """
    consolidated = chunk_files.compact_chunks(spark, saved, f"{paths.reports}/consolidated", files)
    report = quality.quality_report(consolidated, REPORTED_COLUMNS)
    csv_io.write_csv(report, f"{paths.reports}/quality_report", files=1)
    top = quality.top_values(consolidated, "postcode", k=10)
    csv_io.write_csv(top, f"{paths.reports}/top_postcodes", files=1)
    return csv_io.read_csv(spark, f"{paths.reports}/quality_report", ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in report.schema.fields))


def run_all(spark: SparkSession, rows: DataFrame, gazetteer: DataFrame, paths: RunPaths,
            earlier_saved: DataFrame | None = None, earlier_store: DataFrame | None = None,
            radius_m: float = 100.0) -> DataFrame:
    """Run the main enrichment, then reporting over all results; return the ten postcodes
    nearest to the most points (every saved row counted, repeats included)."""
    enrich_nearest(spark, rows, gazetteer, paths, earlier_saved, earlier_store, radius_m)
    everything = saved_rows(spark, paths, earlier_saved)
    reporting(spark, everything, paths)
    return csv_io.read_csv(spark, f"{paths.reports}/top_postcodes", "postcode string, frecuencia bigint")


def failed(col: str = "estado_api"):
    return F.col(col).isin(list(R.FAILURE_CODES))


def retry_failed(spark: SparkSession, saved: DataFrame, reply_log: DataFrame, paths: RunPaths) -> DataFrame:
    """Replace saved failures by newer lookup outcomes where those succeed.

    ``reply_log`` holds the raw replies of the new lookups.  Only chunks with a replaced
    row are rewritten, as new chunk files numbered after the last one.  Returns the
    distinct saved rows after replacement.
    """
    outcomes = remote_outcomes(reply_log).filter(~failed())
    payload = [c for c in ENRICHED_COLUMNS if c not in ("lat", "lon")]
    renamed = outcomes.select("lat", "lon", *[F.col(c).alias(f"_new_{c}") for c in payload])
    joined = saved.join(renamed, on=["lat", "lon"], how="left")
    newer = failed() & F.col("_new_estado_api").isNotNull()
    checkpoint_root(spark)
    updated = joined.select(
        "chunk_file", "lat", "lon",
        *[F.when(newer, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in payload],
        newer.alias("_changed")).checkpoint(eager=True)
    changed_chunks = updated.filter("_changed").select("chunk_file").distinct()
    base = chunk_files.last_chunk_number(saved) + 1
    numbers = ordering.ordered_row_number(changed_chunks, [
        chunk_files.chunk_number(F.col("chunk_file")), F.col("chunk_file")], name="_k")
    renumbered = updated.join(numbers, "chunk_file").withColumn(
        "chunk_file", chunk_files.chunk_name(F.col("_k") + F.lit(base - 1)))
    chunk_files.write_chunks(renumbered, paths.chunks)
    return updated.select(*ENRICHED_COLUMNS).distinct()


def upsert_store(spark: SparkSession, existing: DataFrame, source: DataFrame, target: str) -> DataFrame:
    """Merge lookup outcomes into the results table and write the merged table to ``target``.

    Stored failures of a point whose new outcome is not a failure take the new values
    (id and insert time kept); points not stored yet are inserted with ids after the
    largest one, in ascending ``(lat, lon)``, stamped with the merge time.  The whole
    merged table is written as a new snapshot in one job, so readers see all or nothing.
    """
    good = source.filter(~failed())
    payload = ["postcode", "admin_district", "region", "latitude", "longitude", "estado_api",
               "descripcion_estado"]
    renamed = good.select("lat", "lon", *[F.col(c).alias(f"_new_{c}") for c in payload])
    joined = existing.join(renamed, on=["lat", "lon"], how="left")
    newer = failed() & F.col("_new_estado_api").isNotNull()
    stored_names = {"latitude": "result_lat", "longitude": "result_lon"}
    updated = joined.select(
        "id", "lat", "lon",
        *[F.when(newer, F.col(f"_new_{c}")).otherwise(F.col(stored_names.get(c, c))).alias(stored_names.get(c, c))
          for c in payload],
        "created_at").select(*STORE_COLUMNS)
    fresh = source.join(existing.select("lat", "lon").distinct(), on=["lat", "lon"], how="left_anti")
    inserted = store.shape_for_store(fresh, store.next_id(existing), ["lat", "lon"])
    merged = updated.unionByName(inserted.select(*STORE_COLUMNS))
    merged.write.mode("overwrite").parquet(target)
    return store.read_store(spark, target)


def refresh_store(spark: SparkSession, existing: DataFrame, gazetteer: DataFrame, target: str, radius_m: float = 100.0) -> DataFrame:
    """Match every stored point again, after a new release of the postcode list.

    The refreshed table is written to ``target`` as a new snapshot in one job, so readers see all
    or nothing; ``id``, ``lat``, ``lon`` and ``created_at`` stay.  Returns its rows with ``change``:
    ``same``, ``gained``, ``lost`` or ``changed``, comparing the new postcode with the stored one.
    """
    checkpoint_root(spark)
    kept = existing.select("id", "lat", "lon", "created_at", F.col("postcode").alias("_stored"))
    matched = spatial.nearest_postcode(kept, gazetteer, radius_m)
    change = (F.when(F.col("postcode").eqNullSafe(F.col("_stored")), "same").when(F.col("_stored").isNull(), "gained")
              .when(F.col("postcode").isNull(), "lost").otherwise("changed"))
    refreshed = matched.select(
        "*", F.lit(R.OK_CODE).cast("bigint").alias("estado_api"), change.alias("change"),
        F.when(F.col("postcode").isNotNull(), R.OK_TEXT).otherwise(R.NO_RESULT_TEXT).alias("descripcion_estado")).withColumnsRenamed(
        {"latitude": "result_lat", "longitude": "result_lon"}).select(*STORE_COLUMNS, "change").checkpoint()
    store.validate(refreshed)
    refreshed.select(*STORE_COLUMNS).write.mode("overwrite").parquet(target)
    return refreshed
