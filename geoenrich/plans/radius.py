"""Reports that help to choose the search radius: how much more would match further out?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.values import percentage
from geoenrich.operators import clean, spatial
from geoenrich.operators.ordering import join_on_keys
from geoenrich.operators.statistics import exact_quantiles
from geoenrich.plans.nearest import CLEAN_POINTS_CTE, GAZETTEER_CTE, candidates_cte
from geoenrich.session import checkpoint_root
from geoenrich.sources.tables import read_table

#: Radii to compare, in metres.
RADII_M = (50, 100, 250)


def _distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean points with their nearest postcode within the largest radius, searched once."""
    points = clean.clean_points(read_table(spark, data_dir, "coord_points"))
    return spatial.nearest_postcode(points, read_table(spark, data_dir, "postcode_ref"), float(max(RADII_M)), distinct_points=True)


def radius_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per radius: clean points, how many have a postcode that near, and their share in percent."""
    distance = F.col("distance_m")
    counts = _distances(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_points"), *[F.count(F.when(distance <= r, 1)).alias(f"_{r}") for r in RADII_M])
    per_radius = F.explode(F.array(*[F.struct(F.lit(r).alias("radius_m"), F.col(f"_{r}").alias("n")) for r in RADII_M]))
    return counts.select("n_points", per_radius.alias("r")).select(
        "r.radius_m", "n_points", F.col("r.n").alias("n_matched"), percentage(F.col("r.n"), F.col("n_points")).alias("pct_matched"))


def match_distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district of the nearest postcode: matched points and the 50th, 90th and 99th
    percentiles of their distances, searched beyond the usual radius."""
    checkpoint_root(spark)
    matched = _distances(spark, data_dir).where("postcode IS NOT NULL").select("admin_district", "distance_m").checkpoint()
    group = ["admin_district"]
    percentiles = exact_quantiles(matched, "distance_m", [0.5, 0.9, 0.99], group)
    wide = percentiles.groupBy(*group).agg(*[
        F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(f"p{round(100 * p)}_m") for p in (0.5, 0.9, 0.99)])
    return join_on_keys(matched.groupBy(*group).agg(F.count(F.lit(1)).alias("n_points")), wide, group)


_NEAREST_250 = f"""
WITH {CLEAN_POINTS_CTE}, {GAZETTEER_CTE}, {candidates_cte("clean", 250)},
m AS (SELECT c.lat, c.lon, b.b.admin_district AS admin_district, b.b.d AS d FROM clean c LEFT JOIN best b USING (lat, lon))"""

RADIUS_SENSITIVITY_SQL = _NEAREST_250 + """,
r AS (SELECT unnest([50, 100, 250])::INTEGER AS radius_m)
SELECT radius_m, COUNT(*) AS n_points, COUNT(*) FILTER (WHERE d <= radius_m) AS n_matched,
       round_even(100.0::DOUBLE * COUNT(*) FILTER (WHERE d <= radius_m) / COUNT(*), 2) AS pct_matched
FROM m, r GROUP BY radius_m
"""

MATCH_DISTANCE_PERCENTILES_SQL = _NEAREST_250 + """
SELECT admin_district, COUNT(*) AS n_points, quantile_cont(d, 0.5) AS p50_m, quantile_cont(d, 0.9) AS p90_m,
       quantile_cont(d, 0.99) AS p99_m
FROM m WHERE d IS NOT NULL GROUP BY admin_district
"""
