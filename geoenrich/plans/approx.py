"""Approximate reports for tables too large to count exactly in one pass, and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.operators import clean, sketches
from geoenrich.sources.tables import read_table

DECILES = [round(0.1 * k, 1) for k in range(1, 10)]


def approx_distinct_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct postcodes per region and overall, from mergeable HLL sketches."""
    matched = read_table(spark, data_dir, "saved_chunks").filter(F.col("postcode").isNotNull())
    return sketches.distinct_per_group_and_total(matched, "postcode", "region", "approx_postcodes")


def approx_quantiles_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the clean points' latitude and longitude."""
    pts = clean.clean_points(read_table(spark, data_dir, "coord_points"))
    return sketches.approx_quantiles(pts, ["lat", "lon"], DECILES)


def approx_top_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter postcodes of the results table with count estimates."""
    rows = read_table(spark, data_dir, "result_store").filter(F.col("postcode").isNotNull())
    return sketches.heavy_hitters(rows, "postcode", k=10, counters=1000).withColumnRenamed(
        "estimate", "approx_count")


def sample_points(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A one-in-ten sample of clean points, the same for the same seed and input."""
    pts = clean.clean_points(read_table(spark, data_dir, "coord_points"))
    return sketches.hash_sample(pts, ["lat", "lon"], fraction, seed)
