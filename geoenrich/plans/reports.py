"""Reports over saved results: frequency rankings and per-column quality statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.operators import quality
from geoenrich.sources.tables import read_table

#: The seven enriched columns the quality report describes.
REPORTED_COLUMNS = ["postcode", "admin_district", "region", "latitude", "longitude",
                    "estado_api", "descripcion_estado"]

#: The same columns under their results-table names.
STORE_REPORTED_COLUMNS = ["postcode", "admin_district", "region", "result_lat", "result_lon",
                          "estado_api", "descripcion_estado"]


def _chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_chunks")


def top_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent postcodes over all saved rows, repeats counted."""
    return quality.top_values(_chunks(spark, data_dir), "postcode", k=10)


def postcode_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved postcode with its count, dense rank and share of matched rows."""
    return quality.frequency_ranking(_chunks(spark, data_dir), "postcode")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per column of the saved rows."""
    return quality.null_counts(_chunks(spark, data_dir))


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(_chunks(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values per column of the saved rows."""
    return _profile(spark, data_dir).select("columna", "valores_unicos", "porcentaje_unicos")


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier value, per column of the saved rows (null is a value)."""
    return _profile(spark, data_dir).select("columna", "duplicados")


def most_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent non-null value per column of the saved rows."""
    return _profile(spark, data_dir).select("columna", "registro_mas_comun")


def least_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """The least frequent non-null value per column of the saved rows."""
    return _profile(spark, data_dir).select("columna", "registro_menos_comun")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-column quality report over the results table."""
    return quality.quality_report(read_table(spark, data_dir, "result_store"), STORE_REPORTED_COLUMNS)


#: Outcome pairs that are spelled as the enrichment writes them.
CANONICAL_OUTCOMES = [(200, "ok"), (200, "OK"), (-1, "timeout"), (-2, "error de conexion"),
                      (0, "error inesperado")]


def outcome_description_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per saved (status, description) pair, flagging spellings the job never writes."""
    pairs = _chunks(spark, data_dir).groupBy("estado_api", "descripcion_estado").agg(
        F.count(F.lit(1)).alias("n_rows"))
    canonical = F.lit(False)
    for code, text in CANONICAL_OUTCOMES:
        canonical = canonical | ((F.col("estado_api") == code) & (F.col("descripcion_estado") == text))
    canonical = canonical | (F.col("descripcion_estado") == F.lit("OK"))
    return pairs.withColumn("canonical", F.coalesce(canonical, F.lit(False)))


# Reference SQL (DuckDB) stating what the reports above return, used by the tests.

def _column_stats_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """Per-column statistics in DuckDB; ``columns`` pairs a name with 'double', 'long' or 'text'."""
    parts = []
    for name, kind in columns:
        value = f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END" if kind == "double" else name
        parts.append(f"""
SELECT '{name}' AS columna, (SELECT COUNT(*) FROM {table}) AS total,
       SUM(n) FILTER (WHERE v IS NULL) AS nulls, COUNT(v) AS distinct_values,
       CAST(arg_min(v, (-n, v)) FILTER (WHERE v IS NOT NULL) AS VARCHAR) AS most,
       CAST(arg_min(v, (n, v)) FILTER (WHERE v IS NOT NULL) AS VARCHAR) AS least
FROM (SELECT {value} AS v, COUNT(*) AS n FROM {table} GROUP BY ALL)""")
    return " UNION ALL ".join(parts)


def _report_sql(stats: str) -> str:
    return f"""
WITH s AS ({stats}),
t AS (SELECT columna, total, coalesce(nulls, 0) AS nulls, distinct_values, most, least FROM s)
SELECT total::BIGINT AS total_registros, columna, nulls::BIGINT AS cantidad_nulos,
       CASE WHEN total > 0 THEN round_even(nulls * 100.0::DOUBLE / total, 2) END AS porcentaje_nulos,
       distinct_values::BIGINT AS valores_unicos,
       CASE WHEN total > 0 THEN round_even(distinct_values * 100.0::DOUBLE / total, 2) END AS porcentaje_unicos,
       (total - distinct_values - CASE WHEN nulls > 0 THEN 1 ELSE 0 END)::BIGINT AS duplicados,
       most AS registro_mas_comun, least AS registro_menos_comun
FROM t"""


_CHUNK_COLUMNS = [("chunk_file", "text"), ("lat", "double"), ("lon", "double"), ("postcode", "text"),
                  ("admin_district", "text"), ("region", "text"), ("latitude", "double"),
                  ("longitude", "double"), ("estado_api", "long"), ("descripcion_estado", "text")]
_STORE_REPORTED = [("postcode", "text"), ("admin_district", "text"), ("region", "text"),
                   ("result_lat", "double"), ("result_lon", "double"), ("estado_api", "long"),
                   ("descripcion_estado", "text")]

#: Quality report of the results table.
QUALITY_REPORT_SQL = _report_sql(_column_stats_sql("result_store", _STORE_REPORTED))

#: Per-column statistics of the saved rows, one statement per report.
_CHUNK_REPORT_SQL = _report_sql(_column_stats_sql("saved_chunks", _CHUNK_COLUMNS))
NULL_COUNTS_SQL = (f"SELECT columna, total_registros, cantidad_nulos, porcentaje_nulos FROM ({_CHUNK_REPORT_SQL})")
DISTINCT_COUNTS_SQL = f"SELECT columna, valores_unicos, porcentaje_unicos FROM ({_CHUNK_REPORT_SQL})"
DUPLICATE_COUNTS_SQL = f"SELECT columna, duplicados FROM ({_CHUNK_REPORT_SQL})"
MOST_COMMON_SQL = f"SELECT columna, registro_mas_comun FROM ({_CHUNK_REPORT_SQL})"
LEAST_COMMON_SQL = f"SELECT columna, registro_menos_comun FROM ({_CHUNK_REPORT_SQL})"

TOP_POSTCODES_SQL = """
SELECT postcode, COUNT(*) AS frecuencia FROM saved_chunks WHERE postcode IS NOT NULL
GROUP BY postcode ORDER BY frecuencia DESC, postcode LIMIT 10
"""

POSTCODE_FREQUENCY_RANKING_SQL = """
WITH c AS (SELECT postcode, COUNT(*) AS frecuencia FROM saved_chunks WHERE postcode IS NOT NULL GROUP BY postcode)
SELECT postcode, frecuencia, (DENSE_RANK() OVER (ORDER BY frecuencia DESC))::INTEGER AS rank,
       round_even(frecuencia * 100.0::DOUBLE / SUM(frecuencia) OVER (), 2) AS pct
FROM c
"""

OUTCOME_DESCRIPTION_AUDIT_SQL = """
SELECT estado_api, descripcion_estado, COUNT(*) AS n_rows,
       coalesce((estado_api, descripcion_estado) IN ((200, 'ok'), (200, 'OK'), (-1, 'timeout'),
                (-2, 'error de conexion'), (0, 'error inesperado')) OR descripcion_estado = 'OK', FALSE) AS canonical
FROM saved_chunks GROUP BY ALL
"""
