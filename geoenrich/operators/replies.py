"""Operators over logged lookup replies: parse, classify, pick final replies, and turn
single and bulk replies into one enriched row per point.

Raw replies are stored once (see ``geoenrich.operators.remote``); everything here is
derived from that stored log, so re-running a report never repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import replies as R
from geoenrich.sources.tables import ENRICHED_COLUMNS

_POSTCODE_FIELDS = ["postcode", "admin_district", "region", "latitude", "longitude"]


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per ``request_id``: rows logged twice are copies of each other."""
    return log.dropDuplicates(["request_id"])


def parse_replies(log: DataFrame) -> DataFrame:
    """Add the parsed reply: ``is_object, status, n_candidates`` and the first candidate.

    ``n_candidates`` is null when the body is not a JSON object or has no ``result`` key,
    0 for a null or empty result.  A body that cannot be read never raises.
    """
    body = F.col("body")
    parsed = F.from_json(body, R.REPLY_BODY_SCHEMA)
    is_object = R.is_json_object(body)
    first = F.get(parsed["result"], 0)
    return (log.withColumns({"_parsed": parsed, "is_object": is_object})
            .withColumns({
                "status": F.when(F.col("is_object"), F.col("_parsed.status")),
                "n_candidates": F.when(F.col("is_object") & R.has_key(body, "result"),
                                       R.candidate_count(F.col("_parsed.result"))),
                "_first": F.when(F.col("is_object"), first)})
            .withColumns({f: F.col(f"_first.{f}") for f in _POSTCODE_FIELDS})
            .drop("_parsed", "_first"))


def flatten_replies(log: DataFrame) -> DataFrame:
    """One row per request: its integer status, candidate count and first candidate."""
    return (parse_replies(distinct_requests(log))
            .select("request_id", "status", "n_candidates", *_POSTCODE_FIELDS))


def classify_replies(log: DataFrame, throttled_row: bool = False) -> DataFrame:
    """Add ``estado_api, descripcion_estado, error`` to parsed replies (see ``outcome``)."""
    parsed = parse_replies(log) if "is_object" not in log.columns else log
    out = R.outcome(F.col("failure"), F.col("http_status"), F.col("status"),
                    F.col("n_candidates"), F.col("is_object"), throttled_row=throttled_row)
    return (parsed.withColumn("_outcome", out)
            .withColumns({c: F.col(f"_outcome.{c}") for c in ("estado_api", "descripcion_estado", "error")})
            .drop("_outcome"))


def final_replies(log: DataFrame) -> DataFrame:
    """Each point's final reply: its distinct request with the highest attempt.

    A ``max`` over a struct led by ``attempt`` picks it; the aggregate is combined
    map-side, so a point asked about many times never gathers in one task.  Copies of a
    logged row are identical, so they need no removal before the ``max``.
    """
    requests = log
    payload = [c for c in requests.columns if c not in ("lat", "lon", "attempt", "requested_at", "request_id")]
    last = F.max(F.struct("attempt", "requested_at", "request_id", *payload)).alias("_last")
    return (requests.groupBy("lat", "lon").agg(last)
            .select("lat", "lon", *[F.col(f"_last.{c}").alias(c) for c in
                                    ["attempt", "requested_at", "request_id", *payload]]))


def enriched_outcomes(classified: DataFrame) -> DataFrame:
    """Shape classified replies as enriched rows; postcode fields only on 'ok' rows."""
    ok = F.col("descripcion_estado") == F.lit(R.OK_TEXT)
    return classified.select(
        "lat", "lon", *[F.when(ok, F.col(f)).alias(f) for f in _POSTCODE_FIELDS],
        F.col("estado_api").cast("bigint").alias("estado_api"), "descripcion_estado")


def remote_outcomes(log: DataFrame) -> DataFrame:
    """One enriched row per point from its final logged reply."""
    return enriched_outcomes(classify_replies(final_replies(log))).select(*ENRICHED_COLUMNS)


def error_records(log: DataFrame) -> DataFrame:
    """Error-log records: one per distinct request that is neither throttled nor 'ok'.

    Columns ``request_id, lat, lon, error, timestamp`` where ``timestamp`` is epoch
    seconds of the record, taken when the record is written (never before the request).
    """
    classified = classify_replies(distinct_requests(log), throttled_row=True)
    written_at = F.greatest(F.unix_micros(F.current_timestamp()), F.unix_micros("requested_at")) / F.lit(1e6)
    return (classified.filter(F.col("error").isNotNull())
            .select("request_id", "lat", "lon", "error", written_at.alias("timestamp")))


def final_bulk_replies(bulk_log: DataFrame) -> DataFrame:
    """Per ``batch_id`` the row with the highest attempt (copies of a row count once)."""
    payload = [c for c in bulk_log.columns if c not in ("batch_id", "attempt")]
    last = F.max(F.struct("attempt", *payload)).alias("_last")
    return (bulk_log.groupBy("batch_id").agg(last)
            .select("batch_id", *[F.col(f"_last.{c}").alias(c) for c in ["attempt", *payload]]))


def bulk_outcomes(bulk_log: DataFrame) -> DataFrame:
    """One enriched row per point of every batch's final reply, keyed by batch and position.

    timeout -> -1 and no HTTP status or HTTP >= 400 -> -2 cover the whole batch; a body
    that is not an object with integer status 200 and exactly one element per requested
    point gives 0 to every point; otherwise element i answers point i (200 'ok' with its
    first candidate, or 200 'OK' for a null or empty result).  A batch holds at most 100
    points, so its explode is bounded.
    """
    final = final_bulk_replies(bulk_log)
    points = F.from_json("request_body", R.BULK_REQUEST_SCHEMA)["geolocations"]
    body = F.from_json("body", R.BULK_BODY_SCHEMA)
    parsed = final.select(
        "batch_id", "requested_at", "http_status", "failure",
        R.is_json_object(F.col("body")).alias("_is_object"), body.alias("_body"), points.alias("_points"))
    elements = F.coalesce(F.col("_body.result"), F.array_repeat(F.lit(None).cast(_BULK_ELEMENT), 0))
    timeout = F.coalesce(F.col("failure") == F.lit(R.TIMEOUT_FAILURE), F.lit(False))
    connection = F.col("http_status").isNull() | (F.col("http_status") >= 400)
    readable = (F.col("_is_object") & F.coalesce(F.col("_body.status") == 200, F.lit(False))
                & F.coalesce(F.size(F.col("_body.result")) == F.size(F.col("_points")), F.lit(False)))
    code = (F.when(timeout, F.lit(R.TIMEOUT_CODE)).when(connection, F.lit(R.CONNECTION_CODE))
            .when(~readable, F.lit(R.UNEXPECTED_CODE)).otherwise(F.lit(R.OK_CODE)))
    # Pair point i with reply element i before exploding, so that each row carries only
    # its own element rather than the whole reply.
    staged = parsed.select(
        "batch_id", "requested_at", code.cast("bigint").alias("estado_api"),
        F.posexplode(F.arrays_zip(F.col("_points").alias("point"), elements.alias("element")))
        .alias("position", "_pair")).filter(F.col("_pair.point").isNotNull())
    n_candidates = R.candidate_count(F.col("_pair.element.result"))
    text = (F.when(F.col("estado_api") == R.TIMEOUT_CODE, F.lit(R.TIMEOUT_TEXT))
            .when(F.col("estado_api") == R.CONNECTION_CODE, F.lit(R.CONNECTION_TEXT))
            .when(F.col("estado_api") == R.UNEXPECTED_CODE, F.lit(R.UNEXPECTED_TEXT))
            .when(n_candidates > 0, F.lit(R.OK_TEXT)).otherwise(F.lit(R.NO_RESULT_TEXT)))
    out = staged.withColumns({"descripcion_estado": text, "_first": F.get(F.col("_pair.element.result"), 0)})
    ok = F.col("descripcion_estado") == F.lit(R.OK_TEXT)
    return out.select(
        "batch_id", F.col("position").cast("int").alias("position"),
        F.col("_pair.point.latitude").alias("lat"), F.col("_pair.point.longitude").alias("lon"),
        *[F.when(ok, F.col(f"_first.{f}")).alias(f) for f in _POSTCODE_FIELDS],
        "estado_api", "descripcion_estado", "requested_at")


_BULK_ELEMENT = (f"struct<query: struct<latitude: double, longitude: double>, "
                 f"result: array<{R.CANDIDATE_SCHEMA}>>")


def latest_bulk_outcome_per_point(outcomes: DataFrame) -> DataFrame:
    """One row per point: the batch with the latest request time, then the larger batch id."""
    payload = [c for c in ENRICHED_COLUMNS if c not in ("lat", "lon")]
    last = F.max(F.struct("requested_at", "batch_id", "position", *payload)).alias("_last")
    return (outcomes.groupBy("lat", "lon").agg(last)
            .select("lat", "lon", *[F.col(f"_last.{c}").alias(c) for c in payload]))
