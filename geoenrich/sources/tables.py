"""Declared schemas of the project's tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Raw coordinate rows as uploaded.
POINT_ROWS_SCHEMA = ("source_file string, line_no bigint, lat double, lon double, "
                     "captured_at timestamp")

#: The postcode list (gazetteer).
GAZETTEER_SCHEMA = ("postcode string, admin_district string, region string, "
                    "latitude double, longitude double")

#: One enriched point, as saved in chunk files.
ENRICHED_SCHEMA = ("lat double, lon double, postcode string, admin_district string, "
                   "region string, latitude double, longitude double, estado_api bigint, "
                   "descripcion_estado string")

#: Enriched columns in their saved order.
ENRICHED_COLUMNS = ["lat", "lon", "postcode", "admin_district", "region", "latitude",
                    "longitude", "estado_api", "descripcion_estado"]

#: The results table (serial id, matched position renamed, insert time).
STORE_SCHEMA = ("id bigint, lat double, lon double, postcode string, admin_district string, "
                "region string, result_lat double, result_lon double, estado_api bigint, "
                "descripcion_estado string, created_at timestamp")

STORE_COLUMNS = ["id", "lat", "lon", "postcode", "admin_district", "region", "result_lat",
                 "result_lon", "estado_api", "descripcion_estado", "created_at"]

#: One single-point request to the lookup service and its reply, as logged.
REPLY_LOG_SCHEMA = ("request_id bigint, lat double, lon double, attempt int, "
                    "requested_at timestamp, http_status int, retry_after string, "
                    "failure string, elapsed_ms int, body string")

#: One bulk request and its reply, as logged.
BULK_LOG_SCHEMA = ("batch_id bigint, attempt int, requested_at timestamp, http_status int, "
                   "failure string, request_body string, body string")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
