"""Checks of uploaded coordinate files before they are enriched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.geo import UK_BOX
from geoenrich.functions.values import is_present
from geoenrich.operators.clean import union_by_name
from geoenrich.session import run_folder
from geoenrich.sources.tables import POINT_ROWS_SCHEMA, read_table

_COLUMNS = [field.split()[0] for field in POINT_ROWS_SCHEMA.split(", ")]


def find_swapped(rows: DataFrame) -> DataFrame:
    """Add ``inside`` and ``swapped``: whether ``(lat, lon)`` lies in the box, or only the exchanged pair does."""
    lat, lon = F.col("lat"), F.col("lon")
    present = is_present(lat) & is_present(lon)
    inside = F.coalesce(present & UK_BOX.contains(lat, lon), F.lit(False))
    return rows.withColumns({"inside": inside, "swapped": ~inside & F.coalesce(present & UK_BOX.contains(lon, lat), F.lit(False))})


def swapped_coordinates(spark: SparkSession, data_dir: str, repaired: str | None = None) -> DataFrame:
    """Per uploaded file with exchanged coordinates: its rows, those inside the box and those swapped.

    The swapped rows are written to ``repaired`` (by default a new run folder) with latitude
    and longitude put right.
    """
    rows = find_swapped(union_by_name([read_table(spark, data_dir, name).select(*_COLUMNS)
                                       for name in ("coord_points", "field_uploads")]))
    (rows.where("swapped").withColumns({"lat": F.col("lon"), "lon": F.col("lat")}).select(*_COLUMNS)
     .write.mode("overwrite").parquet(repaired or f"{run_folder(spark, 'swapped_coordinates')}/repaired"))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("inside"), 1)).alias("n_inside"),
        F.count(F.when(F.col("swapped"), 1)).alias("n_swapped")).where("n_swapped > 0")


SWAPPED_COORDINATES_SQL = """
WITH rows_ AS (SELECT source_file, lat, lon FROM coord_points UNION ALL SELECT source_file, lat, lon FROM field_uploads),
flagged AS (SELECT source_file, coalesce(NOT isnan(lat) AND NOT isnan(lon), false) AS p,
                   lat BETWEEN 49.9::DOUBLE AND 60.9::DOUBLE AND lon BETWEEN -8.6::DOUBLE AND 1.8::DOUBLE AS i,
                   lon BETWEEN 49.9::DOUBLE AND 60.9::DOUBLE AND lat BETWEEN -8.6::DOUBLE AND 1.8::DOUBLE AS s
            FROM rows_)
SELECT source_file, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE p AND i) AS n_inside,
       COUNT(*) FILTER (WHERE p AND s AND NOT i) AS n_swapped
FROM flagged GROUP BY source_file HAVING COUNT(*) FILTER (WHERE p AND s AND NOT i) > 0
"""
