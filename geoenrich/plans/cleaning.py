"""Cleaning reports over the raw coordinate rows (``coord_points``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoenrich.operators import clean
from geoenrich.sources.tables import read_table


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with every column present (NaN counts as missing)."""
    return clean.drop_nulls(read_table(spark, data_dir, "coord_points"))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ``(lat, lon)``: the first by ``(source_file, line_no)``."""
    return clean.drop_duplicates(read_table(spark, data_dir, "coord_points"),
                                 key=["lat", "lon"], order=["source_file", "line_no"])


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates as 64-bit doubles and ``line_no`` as text; a bad value fails the job."""
    return clean.cast_columns(read_table(spark, data_dir, "coord_points"),
                              {"lat": "float", "lon": "float", "line_no": "string"})


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``lat``/``lon`` renamed to ``latitude``/``longitude``; the unknown ``elevation`` is ignored."""
    return clean.rename_columns(read_table(spark, data_dir, "coord_points"),
                                {"lat": "latitude", "lon": "longitude", "elevation": "height"})


def clean_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw coordinate pair cleaned in the project's order."""
    return clean.clean_chain(read_table(spark, data_dir, "coord_points").select("lat", "lon"))


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows inside the UK box, bounds inclusive."""
    return clean.bbox_filter(read_table(spark, data_dir, "coord_points"))


def project_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows reduced to the coordinate pair."""
    return clean.project_coordinates(read_table(spark, data_dir, "coord_points"))


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved chunk rows stacked with the results table, aligned by column name."""
    return clean.union_by_name([read_table(spark, data_dir, "saved_chunks"),
                                read_table(spark, data_dir, "result_store")])


# Reference SQL (DuckDB) stating what the reports above return, used by the tests.

_PRESENT = "lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)"

DROP_NULLS_SQL = f"""
SELECT * FROM coord_points
WHERE source_file IS NOT NULL AND line_no IS NOT NULL AND captured_at IS NOT NULL AND {_PRESENT}
"""

DROP_DUPLICATES_SQL = """
SELECT source_file, line_no, lat, lon, captured_at FROM coord_points
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY source_file, line_no) = 1
"""

CAST_COLUMNS_SQL = "SELECT source_file, line_no::VARCHAR AS line_no, lat, lon, captured_at FROM coord_points"

RENAME_COLUMNS_SQL = ("SELECT source_file, line_no, lat AS latitude, lon AS longitude, captured_at "
                      "FROM coord_points")

CLEAN_CHAIN_SQL = f"SELECT DISTINCT lat AS latitude, lon AS longitude FROM coord_points WHERE {_PRESENT}"

BBOX_FILTER_SQL = """
SELECT * FROM coord_points
WHERE lat BETWEEN 49.9::DOUBLE AND 60.9::DOUBLE AND lon BETWEEN -8.6::DOUBLE AND 1.8::DOUBLE
  AND NOT isnan(lat) AND NOT isnan(lon)
"""

PROJECT_COORDINATES_SQL = "SELECT lat, lon FROM coord_points"

UNION_BY_NAME_SQL = """
SELECT chunk_file, lat, lon, postcode, admin_district, region, latitude, longitude, estado_api,
       descripcion_estado, NULL::BIGINT AS id, NULL::DOUBLE AS result_lat, NULL::DOUBLE AS result_lon,
       NULL::TIMESTAMPTZ AS created_at FROM saved_chunks
UNION ALL
SELECT NULL, lat, lon, postcode, admin_district, region, NULL, NULL, estado_api, descripcion_estado,
       id, result_lat, result_lon, created_at FROM result_store
"""
