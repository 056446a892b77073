"""Reports built on the nearest-postcode search over clean points.

Clean points are the distinct usable ``(lat, lon)`` pairs of the raw rows inside the UK
box; the search radius is 100 m on a sphere of radius 6,371,008.8 m.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.geo import UK_BOX
from geoenrich.functions.values import percentage
from geoenrich.operators import clean, spatial
from geoenrich.operators.quality import top_values
from geoenrich.operators.statistics import exact_median
from geoenrich.sources.tables import read_table

RADIUS_M = 100.0


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_points(read_table(spark, data_dir, "coord_points"))


def matched_clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean points with their nearest postcode within 100 m (nulls without one)."""
    gazetteer = read_table(spark, data_dir, "postcode_ref")
    return spatial.nearest_postcode(_clean(spark, data_dir), gazetteer, RADIUS_M, distinct_points=True)


def nearest_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable raw row (repeats kept, in or out of the box) with its nearest postcode."""
    rows = clean.present_points(read_table(spark, data_dir, "coord_points"))
    gazetteer = read_table(spark, data_dir, "postcode_ref")
    return spatial.nearest_postcode(rows.select("source_file", "line_no", "lat", "lon"),
                                    gazetteer, RADIUS_M)


def k_nearest_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest postcodes within 100 m of each clean point, ranked."""
    gazetteer = read_table(spark, data_dir, "postcode_ref")
    return spatial.k_nearest_postcodes(_clean(spark, data_dir), gazetteer, k=3, radius_m=RADIUS_M)


def points_within_radius_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postcode with a position, the clean points within 100 m of it (nearest or not)."""
    gazetteer = read_table(spark, data_dir, "postcode_ref")
    per_position = spatial.positions_within_radius(_clean(spark, data_dir), gazetteer, RADIUS_M)
    located = spatial.usable_gazetteer(gazetteer).select("postcode", "latitude", "longitude")
    return located.join(per_position, on=["latitude", "longitude"]).select("postcode", "n_points")


def postcode_coverage_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: reference postcodes, those nearest to a clean point, and points matched."""
    gazetteer = read_table(spark, data_dir, "postcode_ref")
    matched = matched_clean_points(spark, data_dir).filter(F.col("postcode").isNotNull())
    per_postcode = matched.groupBy("postcode").agg(F.count(F.lit(1)).alias("_points"))
    joined = gazetteer.select("postcode", "admin_district").join(per_postcode, on="postcode", how="left")
    return joined.groupBy("admin_district").agg(
        F.count(F.lit(1)).alias("n_postcodes"),
        F.count("_points").alias("n_used"),
        F.coalesce(F.sum("_points"), F.lit(0)).cast("bigint").alias("n_points"))


def unmatched_points_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage gaps: clean points with no postcode within 100 m, per 0.1-degree cell."""
    matched = matched_clean_points(spark, data_dir)
    cells = matched.select(
        (F.floor(F.col("lat") * 10) / 10).alias("cell_lat"),
        (F.floor(F.col("lon") * 10) / 10).alias("cell_lon"),
        F.col("postcode").isNull().alias("_unmatched"))
    return (cells.groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.when(F.col("_unmatched"), F.lit(1))).alias("n_unmatched"),
                 F.count(F.lit(1)).alias("n_points"))
            .filter(F.col("n_unmatched") > 0))


def match_distance_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance to the matched postcode per district of the match: count, mean, median, max.

    The median is exact and computed without gathering a district's distances in one task.
    """
    matched = matched_clean_points(spark, data_dir).filter(F.col("postcode").isNotNull())
    summary = matched.groupBy("admin_district").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg("distance_m").alias("mean_m"),
        F.max("distance_m").alias("max_m"))
    medians = exact_median(matched, "distance_m", ["admin_district"]).select(
        F.col("admin_district").alias("_district"), F.col("median").alias("median_m"))
    joined = summary.join(medians, summary["admin_district"].eqNullSafe(medians["_district"]), "left")
    return joined.select("admin_district", "n_points", "mean_m", "median_m", "max_m")


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten districts whose postcodes are nearest to the most clean points."""
    matched = matched_clean_points(spark, data_dir).filter(F.col("postcode").isNotNull())
    return top_values(matched, "admin_district", k=10, count_name="n_points")



def match_rate_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: its distinct clean points, how many have a postcode within 100 m,
    and that share in percent.  A file with a low share points at a bad upload (swapped
    coordinates, a placeholder position) rather than at gaps in the postcode list.

    The search runs once per distinct point; points are then attributed to every file
    that recorded them.
    """
    raw = read_table(spark, data_dir, "coord_points")
    file_points = (clean.present_points(raw).filter(UK_BOX.contains(F.col("lat"), F.col("lon")))
                   .select("source_file", "lat", "lon").distinct())
    matched = matched_clean_points(spark, data_dir).select(
        "lat", "lon", F.col("postcode").isNotNull().alias("_matched"))
    joined = file_points.join(matched, on=["lat", "lon"])
    return joined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count(F.when(F.col("_matched"), F.lit(1))).alias("n_matched")).withColumn(
        "pct_matched", percentage(F.col("n_matched"), F.col("n_points")))


# Reference SQL (DuckDB) stating what the reports above return, used by the tests.  The
# search is an independent brute force over a latitude band one radius wide.

_HAVERSINE = ("2 * 6371008.8 * asin(least(1, sqrt(pow(sin(radians(g.latitude - p.lat) / 2), 2)"
              " + cos(radians(p.lat)) * cos(radians(g.latitude)) * pow(sin(radians(g.longitude - p.lon) / 2), 2))))")

CLEAN_POINTS_CTE = """
clean AS (SELECT DISTINCT lat, lon FROM coord_points
          WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
            AND lat BETWEEN 49.9::DOUBLE AND 60.9::DOUBLE AND lon BETWEEN -8.6::DOUBLE AND 1.8::DOUBLE)"""

GAZETTEER_CTE = """
g0 AS (SELECT * FROM postcode_ref WHERE latitude IS NOT NULL AND longitude IS NOT NULL
       AND NOT isnan(latitude) AND NOT isnan(longitude))"""


def candidates_cte(points: str, radius_m: int = 100) -> str:
    """Every postcode within ``radius_m`` of each point of CTE ``points``, with distance ``d``."""
    degrees = radius_m / 100_000
    return f"""
cand AS (SELECT p.lat, p.lon, g.postcode, g.admin_district, g.region, g.latitude, g.longitude, {_HAVERSINE} AS d
         FROM {points} p JOIN g0 g ON g.latitude BETWEEN p.lat - {degrees} AND p.lat + {degrees}
         WHERE {_HAVERSINE} <= {radius_m}),
best AS (SELECT lat, lon, arg_min(struct_pack(postcode, admin_district, region, latitude, longitude, d),
                                  (d, postcode)) AS b
         FROM cand GROUP BY lat, lon)"""


NEAREST_POSTCODE_SQL = f"""
WITH rows_ AS (SELECT source_file, line_no, lat, lon FROM coord_points
               WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
pts AS (SELECT DISTINCT lat, lon FROM rows_), {GAZETTEER_CTE}, {candidates_cte("pts")}
SELECT r.source_file, r.line_no, r.lat, r.lon, b.postcode, b.admin_district, b.region, b.latitude,
       b.longitude, b.d AS distance_m
FROM rows_ r LEFT JOIN best USING (lat, lon)
"""

K_NEAREST_POSTCODES_SQL = f"""
WITH {CLEAN_POINTS_CTE}, {GAZETTEER_CTE}, {candidates_cte("clean")},
ranked AS (SELECT lat, lon, postcode, d, row_number() OVER (PARTITION BY lat, lon ORDER BY d, postcode) AS rank
           FROM cand)
SELECT lat, lon, rank::INTEGER AS rank, postcode, d AS distance_m FROM ranked WHERE rank <= 3
"""

POINTS_WITHIN_RADIUS_COUNTS_SQL = f"""
WITH {CLEAN_POINTS_CTE}, {GAZETTEER_CTE}, {candidates_cte("clean")}
SELECT postcode, COUNT(*) AS n_points FROM cand GROUP BY postcode
"""

_MATCHED = f"""
WITH {CLEAN_POINTS_CTE}, {GAZETTEER_CTE}, {candidates_cte("clean")},
m AS (SELECT c.lat, c.lon, b.b.postcode AS postcode, b.b.admin_district AS admin_district, b.b.d AS d
      FROM clean c LEFT JOIN best b USING (lat, lon))"""

POSTCODE_COVERAGE_BY_DISTRICT_SQL = _MATCHED + """,
per AS (SELECT postcode, COUNT(*) AS n FROM m WHERE postcode IS NOT NULL GROUP BY postcode)
SELECT r.admin_district, COUNT(*) AS n_postcodes, COUNT(per.n) AS n_used, coalesce(SUM(per.n), 0)::BIGINT AS n_points
FROM postcode_ref r LEFT JOIN per USING (postcode) GROUP BY r.admin_district
"""

UNMATCHED_POINTS_BY_CELL_SQL = _MATCHED + """
SELECT floor(lat * 10) / 10 AS cell_lat, floor(lon * 10) / 10 AS cell_lon,
       COUNT(*) FILTER (WHERE postcode IS NULL) AS n_unmatched, COUNT(*) AS n_points
FROM m GROUP BY ALL HAVING COUNT(*) FILTER (WHERE postcode IS NULL) > 0
"""

MATCH_DISTANCE_BY_DISTRICT_SQL = _MATCHED + """
SELECT admin_district, COUNT(*) AS n_points, AVG(d) AS mean_m, MEDIAN(d) AS median_m, MAX(d) AS max_m
FROM m WHERE postcode IS NOT NULL GROUP BY admin_district
"""

TOP_DISTRICTS_SQL = _MATCHED + """
SELECT admin_district, COUNT(*) AS n_points FROM m WHERE admin_district IS NOT NULL
GROUP BY admin_district ORDER BY n_points DESC, admin_district LIMIT 10
"""

MATCH_RATE_BY_SOURCE_FILE_SQL = _MATCHED + """,
fp AS (SELECT DISTINCT source_file, lat, lon FROM coord_points
       WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
         AND lat BETWEEN 49.9::DOUBLE AND 60.9::DOUBLE AND lon BETWEEN -8.6::DOUBLE AND 1.8::DOUBLE)
SELECT source_file, COUNT(*) AS n_points, COUNT(*) FILTER (WHERE m.postcode IS NOT NULL) AS n_matched,
       round_even(COUNT(*) FILTER (WHERE m.postcode IS NOT NULL) * 100.0::DOUBLE / COUNT(*), 2) AS pct_matched
FROM fp JOIN m USING (lat, lon) GROUP BY source_file
"""
