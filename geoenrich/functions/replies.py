"""Parsing and classifying lookup-service replies with built-in JSON functions.

A reply body is read with ``from_json`` against a declared schema; ``json_object_keys``
tells a JSON object from anything else (HTML pages, truncated text, arrays).  A
``status`` that is not an integer JSON number parses as null.  Nothing here raises on a
bad body: every reply becomes a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One candidate postcode in a reply, nearest first.
CANDIDATE_SCHEMA = ("struct<postcode: string, admin_district: string, region: string, "
                    "latitude: double, longitude: double, distance: double>")

#: A single-point reply body.
REPLY_BODY_SCHEMA = f"status bigint, result array<{CANDIDATE_SCHEMA}>"

#: A bulk reply body: one element per requested point.
BULK_BODY_SCHEMA = ("status bigint, result array<struct<query: struct<latitude: double, "
                    f"longitude: double>, result: array<{CANDIDATE_SCHEMA}>>>")

#: A bulk request body.
BULK_REQUEST_SCHEMA = "geolocations array<struct<latitude: double, longitude: double>>"

#: Outcome codes and descriptions, as stored in the results table.
OK_CODE, OK_TEXT = 200, "ok"
NO_RESULT_TEXT = "OK"
TIMEOUT_CODE, TIMEOUT_TEXT = -1, "timeout"
CONNECTION_CODE, CONNECTION_TEXT = -2, "error de conexion"
UNEXPECTED_CODE, UNEXPECTED_TEXT = 0, "error inesperado"
THROTTLED_TEXT = "throttled"
FAILURE_CODES = (TIMEOUT_CODE, CONNECTION_CODE, UNEXPECTED_CODE)

#: Error-log texts for each outcome (the detail after a colon is free text).
NO_RESULT_ERROR = "No se encontro ningun resultado"
TIMEOUT_ERROR = "Timeout..."
CONNECTION_ERROR_PREFIX = "Error de conexion: "
UNEXPECTED_ERROR_PREFIX = "Error inesperado: "

#: Transport failure text for a request that timed out.
TIMEOUT_FAILURE = "timeout"


def is_json_object(body: Column) -> Column:
    """True when the text is a JSON object (null body, HTML or truncated JSON give False)."""
    return F.json_object_keys(body).isNotNull()


def has_key(body: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.json_object_keys(body), F.lit(key)), F.lit(False))


def candidate_count(result: Column) -> Column:
    """Length of a parsed result array; 0 when it is null."""
    return F.when(result.isNull(), F.lit(0)).otherwise(F.size(result)).cast("int")


def outcome(failure: Column, http_status: Column, body_status: Column, n_candidates: Column,
            is_object: Column, throttled_row: bool = False) -> Column:
    """Status code, description and error text of one reply, first matching rule wins.

    timeout -> -1; no HTTP status or HTTP >= 400 -> -2; body without an integer status -> 0;
    status 200 with candidates -> 200 'ok'; otherwise the body status and 'OK'.  With
    ``throttled_row`` a 429 reply is reported as 'throttled' with a null code.
    """
    def result(code, text, error):
        return F.struct(code.cast("bigint").alias("estado_api"),
                        F.lit(text).alias("descripcion_estado"),
                        error.cast("string").alias("error"))
    null = F.lit(None)
    connection_detail = F.coalesce(failure, F.concat(F.lit("HTTP status "), http_status.cast("string")),
                                   F.lit("no reply"))
    unexpected_detail = F.when(is_object, F.lit("'status'")).otherwise(F.lit("body is not a JSON object"))
    chain = F.when(F.coalesce(failure == F.lit(TIMEOUT_FAILURE), F.lit(False)),
                   result(F.lit(TIMEOUT_CODE), TIMEOUT_TEXT, F.lit(TIMEOUT_ERROR)))
    if throttled_row:
        chain = F.when(F.coalesce(http_status == 429, F.lit(False)),
                       result(null, THROTTLED_TEXT, null)).when(
            F.coalesce(failure == F.lit(TIMEOUT_FAILURE), F.lit(False)),
            result(F.lit(TIMEOUT_CODE), TIMEOUT_TEXT, F.lit(TIMEOUT_ERROR)))
    return (chain
            .when(http_status.isNull() | (http_status >= 400),
                  result(F.lit(CONNECTION_CODE), CONNECTION_TEXT,
                         F.concat(F.lit(CONNECTION_ERROR_PREFIX), connection_detail)))
            .when(~is_object | body_status.isNull(),
                  result(F.lit(UNEXPECTED_CODE), UNEXPECTED_TEXT,
                         F.concat(F.lit(UNEXPECTED_ERROR_PREFIX), unexpected_detail)))
            .when((body_status == 200) & (n_candidates > 0),
                  result(F.lit(OK_CODE), OK_TEXT, null))
            .otherwise(result(body_status, NO_RESULT_TEXT, F.lit(NO_RESULT_ERROR))))
