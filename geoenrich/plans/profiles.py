"""Column profiles of the raw coordinate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoenrich.operators import profiling
from geoenrich.sources.tables import read_table

NUMERIC = ["line_no", "lat", "lon"]
COORDINATES = ["lat", "lon"]


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coord_points")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts and, per column, its type and present (non-null, non-NaN) cells."""
    return profiling.table_overview(_rows(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of line_no, lat and lon."""
    return profiling.describe_numeric(_rows(spark, data_dir), NUMERIC)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width bins (Sturges' rule) of latitude and longitude, empty bins included."""
    return profiling.histogram(_rows(spark, data_dir), COORDINATES)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of latitude and longitude on 200 grid points (Scott's bandwidth)."""
    return profiling.kernel_density(_rows(spark, data_dir), COORDINATES)


def skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected sample skewness of latitude and longitude, rounded to 2 decimals."""
    return profiling.skewness(_rows(spark, data_dir), COORDINATES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of line_no, lat and lon."""
    return profiling.correlation_matrix(_rows(spark, data_dir), NUMERIC)


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per column: type, missing and distinct shares, most common value, numeric summary, skewness and its strongest correlation."""
    return profiling.profile_report(_rows(spark, data_dir))


# Reference SQL (DuckDB) stating what the profiles above return, used by the tests.

def _present(c: str) -> str:
    return f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c != "line_no" else "")


TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type, COUNT(*) AS n_rows, "
    f"5::INTEGER AS n_columns, COUNT(*) FILTER (WHERE {_present(c) if t == 'double' else c + ' IS NOT NULL'}) AS non_null "
    f"FROM coord_points"
    for i, (c, t) in enumerate([("source_file", "string"), ("line_no", "bigint"), ("lat", "double"),
                                ("lon", "double"), ("captured_at", "timestamp")]))

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, COUNT(v) AS count, AVG(v) AS mean,
           CASE WHEN COUNT(v) >= 2 THEN STDDEV_SAMP(v) END AS std, MIN(v) AS min,
           quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
           MAX(v) AS max
    FROM (SELECT {c}::DOUBLE AS v FROM coord_points WHERE {_present(c)})""" for c in NUMERIC)

SKEWNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
           CASE WHEN COUNT(v) < 3 THEN NULL WHEN STDDEV_POP(v) = 0 THEN 0.0
                ELSE round_even(SKEWNESS(v), 2) END AS skewness
    FROM (SELECT {c} AS v FROM coord_points WHERE {_present(c)})""" for c in COORDINATES)

HISTOGRAM_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
      WITH v AS (SELECT {c} AS v FROM coord_points WHERE {_present(c)}),
      s AS (SELECT MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n FROM v),
      b AS (SELECT lo, hi, CASE WHEN hi = lo THEN 1 ELSE ceil(log2(n)) + 1 END::INTEGER AS nb FROM s),
      w AS (SELECT lo, nb, (hi - lo) / nb AS w FROM b),
      k AS (SELECT CASE WHEN w.w = 0 THEN 1 ELSE least(floor((v.v - w.lo) / w.w) + 1, w.nb) END::INTEGER AS bin,
                   COUNT(*) AS n FROM v, w GROUP BY 1)
      SELECT '{c}' AS column_name, g.bin::INTEGER AS bin, w.lo + (g.bin - 1) * w.w AS lower,
             w.lo + g.bin * w.w AS upper, coalesce(k.n, 0)::BIGINT AS count
      FROM w, range(1, w.nb + 1) g(bin) LEFT JOIN k ON k.bin = g.bin)""" for c in COORDINATES)

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
           CASE WHEN COUNT(*) >= 2 AND STDDEV_SAMP(x) > 0 AND STDDEV_SAMP(y) > 0
                THEN {'1.0' if a == b else 'CORR(x, y)'} END AS corr, COUNT(*) AS n_pairs
    FROM (SELECT {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM coord_points WHERE {_present(a)} AND {_present(b)})"""
    for a in NUMERIC for b in NUMERIC)

KERNEL_DENSITY_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
      WITH v AS (SELECT {c} AS v FROM coord_points WHERE {_present(c)}),
      s AS (SELECT COUNT(*) AS n, MIN(v) AS lo, MAX(v) AS hi, STDDEV_SAMP(v) AS sd FROM v),
      h AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
      g AS (SELECT i, lo - 3 * h + i * (hi - lo + 6 * h) / 199 AS x, h, n FROM h, range(0, 200) r(i))
      SELECT '{c}' AS column_name, i::INTEGER AS grid_index, x,
             SUM(exp(-pow((x - v) / h, 2) / 2)) / (h * sqrt(2 * pi()) * n) AS density
      FROM g, v GROUP BY i, x, h, n)""" for c in COORDINATES)
