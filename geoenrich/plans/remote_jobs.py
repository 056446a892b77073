"""Service-mode jobs: enrich pending points through the lookup service.

The raw replies are the record: they are fetched once (``operators.remote``), written to
the run's ``replies`` folder, and every result is derived from that written copy.  When
a reply log already exists -- a recorded run, or a replay -- it is used as is and no
request is sent.

Live lookups go chunk by chunk: a chunk's replies are stored, then its outcomes are saved, then
the next chunk begins.  After a stop at any place a restart first saves what was answered and
completes all outputs, and asks only for points without a stored reply.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions import replies as R
from geoenrich.functions.values import epoch_seconds
from geoenrich.operators import ordering, remote, replies
from geoenrich.plans import jobs
from geoenrich.session import checkpoint_root
from geoenrich.sources import chunks as chunk_files
from geoenrich.sources import store
from geoenrich.sources.tables import BULK_LOG_SCHEMA, ENRICHED_COLUMNS, REPLY_LOG_SCHEMA

#: Chunks into which the points of a live run are cut.
CHUNKS = 500


def _log_now(failed: DataFrame) -> DataFrame:
    return failed.select("lat", "lon", "error", epoch_seconds(F.current_timestamp()).alias("timestamp"))


def single_outcomes(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One enriched row per point of a reply log, and an error-log record for each non-'ok' one."""
    classified = replies.classify_replies(replies.final_replies(log))
    return replies.enriched_outcomes(classified), _log_now(classified.filter(F.col("error").isNotNull()))


def bulk_point_outcomes(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One enriched row per point of a bulk log (a point in several batches takes the latest),
    and an error-log record for each point of a failed batch."""
    outcomes = replies.latest_bulk_outcome_per_point(replies.bulk_outcomes(log))
    text = (F.when(F.col("estado_api") == R.TIMEOUT_CODE, F.lit(R.TIMEOUT_ERROR))
            .when(F.col("estado_api") == R.CONNECTION_CODE,
                  F.lit(R.CONNECTION_ERROR_PREFIX + "bulk request failed"))
            .otherwise(F.lit(R.UNEXPECTED_ERROR_PREFIX + "bulk reply does not match its request")))
    return outcomes, _log_now(outcomes.filter(F.col("estado_api").isin(list(R.FAILURE_CODES))).withColumn("error", text))


def stored_replies(spark: SparkSession, path: str, schema: str = REPLY_LOG_SCHEMA) -> DataFrame:
    """The replies that a run stored so far; none if the folder doesn't exist yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _save_logged(spark: SparkSession, log: DataFrame, pending: DataFrame, outcomes_of: Callable, paths: jobs.RunPaths,
                 saved: DataFrame, existing_store: DataFrame, parts: int = 500) -> DataFrame:
    """Save the outcomes of pending points that a reply log answers."""
    outcomes, records = outcomes_of(log)
    answered = outcomes.join(pending, ["lat", "lon"], "left_semi").checkpoint()
    if answered.isEmpty():
        return answered
    return jobs.save_new_rows(spark, answered, paths, saved, existing_store, parts, records=records.join(answered, ["lat", "lon"], "left_semi"))


def _ask_by_chunk(spark: SparkSession, pending: DataFrame, paths: jobs.RunPaths, ask: Callable[[DataFrame, int], DataFrame],
                  outcomes_of: Callable, schema: str, earlier_saved: DataFrame | None, earlier_store: DataFrame | None, parts: int,
                  max_chunks: int | None) -> DataFrame:
    """Look up ``pending`` points; ``ask(points, chunk)`` sends a chunk's requests.  Returns the new rows."""
    known = stored_replies(spark, paths.replies, schema)
    _save_logged(spark, known, pending, outcomes_of, paths, jobs.saved_rows(spark, paths, earlier_saved),
                 jobs.stored_rows(spark, paths, earlier_store), parts=1)
    unasked = pending.join(outcomes_of(known)[0].select("lat", "lon"), ["lat", "lon"], "left_anti").checkpoint()
    if not unasked.isEmpty():
        existing_store = jobs.stored_rows(spark, paths, earlier_store)
        stored = existing_store.select("lat", "lon").join(unasked, ["lat", "lon"], "left_semi").distinct().checkpoint()
        number = chunk_files.last_chunk_number(jobs.saved_rows(spark, paths, earlier_saved)) + 1
        next_id, run = store.next_id(existing_store), uuid.uuid4().hex
        chunked = ordering.split_chunks(unasked, parts).checkpoint()
        chunk_ids = sorted(r["chunk_id"] for r in chunked.select("chunk_id").distinct().collect())
        for number, chunk_id in enumerate(chunk_ids[:max_chunks], number):
            points = chunked.where(F.col("chunk_id") == chunk_id).select("lat", "lon")
            replies_path = f"{paths.replies}/{run}-{number}"
            ask(points, number).write.parquet(replies_path)
            outcomes, records = outcomes_of(spark.read.schema(schema).parquet(replies_path))
            next_id = jobs.save_chunk(spark, outcomes, records, paths, number, next_id, stored)
    return jobs.saved_rows(spark, paths).select(*ENRICHED_COLUMNS).join(pending, ["lat", "lon"], "left_semi")


def enrich_service(spark: SparkSession, rows: DataFrame, paths: jobs.RunPaths, transport: remote.Transport | None = None,
                   earlier_saved: DataFrame | None = None, earlier_store: DataFrame | None = None,
                   policy: remote.LookupPolicy = remote.LookupPolicy(), partitions: int = 15,
                   parts: int = CHUNKS, max_chunks: int | None = None, recorded: DataFrame | None = None) -> DataFrame:
    """Look up clean, unsaved points chunk by chunk, with one request per point.

    Requests go through ``transport``, or a ``recorded`` reply log plays the service.  Every outcome
    becomes a row in a chunk file and in the results table, and each non-'ok' one a line in the error
    log.  A restart repeats no request whose chunk was stored.  ``max_chunks`` stops early (for a
    planned pause).  Returns the rows that this run saved.
    """
    if (transport is None) == (recorded is None):
        raise ValueError("either a transport or a recorded log is needed")

    def ask(points: DataFrame, chunk: int) -> DataFrame:
        if recorded is not None:
            return remote.replay_replies(points, answers, policy, partitions)
        return remote.fetch_replies(points, transport, policy, partitions)

    checkpoint_root(spark)
    # Put in order once, not for every chunk.
    answers = None if recorded is None else remote.recorded_answers(recorded, policy).checkpoint()
    jobs.complete_outputs(spark, paths, jobs.stored_rows(spark, paths, earlier_store),
                          single_outcomes(stored_replies(spark, paths.replies))[1])
    pending = jobs.pending_points(rows, jobs.saved_rows(spark, paths, earlier_saved)).checkpoint()
    return _ask_by_chunk(spark, pending, paths, ask, single_outcomes, REPLY_LOG_SCHEMA, earlier_saved, earlier_store, parts, max_chunks)


def enrich_remote(spark: SparkSession, rows: DataFrame, paths: jobs.RunPaths, reply_log: DataFrame,
                  earlier_saved: DataFrame | None = None, earlier_store: DataFrame | None = None) -> DataFrame:
    """Enrich clean, unsaved points from a log of single-point requests that were already made.

    Points with at least one reply get one row from their final reply; the rows are saved as chunk
    files and results-table rows, and every non-'ok' outcome is logged.  A rerun completes what an
    interrupted run left.  Returns the new rows.
    """
    return _enrich_logged(spark, lambda saved: jobs.pending_points(rows, saved), paths, reply_log, single_outcomes, earlier_saved, earlier_store)


def enrich_bulk(spark: SparkSession, points: DataFrame, paths: jobs.RunPaths,
                earlier_saved: DataFrame | None = None, earlier_store: DataFrame | None = None,
                bulk_log: DataFrame | None = None, transport: remote.BulkTransport | None = None,
                policy: remote.LookupPolicy = remote.LookupPolicy(), partitions: int = 15, parts: int = CHUNKS,
                max_chunks: int | None = None) -> DataFrame:
    """Look up distinct ``points`` not yet saved in requests of at most 100 points.

    Without ``bulk_log`` the batches are sent through ``transport``, chunk by chunk as in
    ``enrich_service``.  Each batch reply becomes one row per point; rows are saved as chunk files and
    results-table rows, with one error line per point of a failed batch.  Returns the new rows.
    """
    def pending_among(saved: DataFrame) -> DataFrame:
        return points.select("lat", "lon").distinct().join(saved.select("lat", "lon").distinct(), ["lat", "lon"], "left_anti")

    if bulk_log is not None:
        return _enrich_logged(spark, pending_among, paths, bulk_log, bulk_point_outcomes, earlier_saved, earlier_store)
    if transport is None:
        raise ValueError("either bulk_log or transport is needed")

    def ask(chunk_points: DataFrame, chunk: int) -> DataFrame:
        batches = ordering.fixed_batches(chunk_points, size=100)
        batches = batches.withColumn("batch_id", F.col("batch_id") + F.lit(chunk << 32))      # one id in all chunks
        return remote.fetch_bulk_replies(batches, transport, policy, partitions)

    checkpoint_root(spark)
    jobs.complete_outputs(spark, paths, jobs.stored_rows(spark, paths, earlier_store),
                          bulk_point_outcomes(stored_replies(spark, paths.replies, BULK_LOG_SCHEMA))[1])
    pending = pending_among(jobs.saved_rows(spark, paths, earlier_saved)).checkpoint()
    return _ask_by_chunk(spark, pending, paths, ask, bulk_point_outcomes, BULK_LOG_SCHEMA, earlier_saved, earlier_store, parts, max_chunks)


def _enrich_logged(spark: SparkSession, pending_among: Callable[[DataFrame], DataFrame], paths: jobs.RunPaths, log: DataFrame,
                   outcomes_of: Callable, earlier_saved: DataFrame | None, earlier_store: DataFrame | None) -> DataFrame:
    checkpoint_root(spark)
    jobs.complete_outputs(spark, paths, jobs.stored_rows(spark, paths, earlier_store), outcomes_of(log)[1])
    saved = jobs.saved_rows(spark, paths, earlier_saved)
    return _save_logged(spark, log, pending_among(saved), outcomes_of, paths, saved, jobs.stored_rows(spark, paths, earlier_store)).select(
        *ENRICHED_COLUMNS)


def bulk_request_points(bulk_log: DataFrame) -> DataFrame:
    """Every distinct point listed in the logged bulk requests."""
    request = F.from_json("request_body", R.BULK_REQUEST_SCHEMA)
    return (bulk_log.select(F.explode(request["geolocations"]).alias("p"))
            .select(F.col("p.latitude").alias("lat"), F.col("p.longitude").alias("lon")).distinct())
