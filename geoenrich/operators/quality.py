"""Data-quality statistics per column and frequency rankings.

``column_profile`` computes, for many columns in one pass: row total, null (or NaN)
cells, exact distinct values, duplicates, and the most and least frequent values.  The
table is exploded to ``(column, value)`` pairs and counted once -- a shuffle aggregation
that is combined map-side, so a value repeated on a third of the rows costs one row per
task -- and a second aggregate per column, also combined map-side, picks the extremes.
No group is ever collected into one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from geoenrich.functions.values import double_text, nan_to_null, percentage

#: Columns of the quality report, in order.
REPORT_COLUMNS = ["total_registros", "columna", "cantidad_nulos", "porcentaje_nulos",
                  "valores_unicos", "porcentaje_unicos", "duplicados", "registro_mas_comun",
                  "registro_menos_comun"]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def _value_struct(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    col = F.col(name)
    long_v = col.cast("bigint") if isinstance(dtype, _INTEGRAL) else F.lit(None).cast("bigint")
    double_v = nan_to_null(col.cast("double")) if isinstance(dtype, _FLOATING) else F.lit(None).cast("double")
    if isinstance(dtype, T.DecimalType):
        double_v = col.cast("double")
    str_v = (col.cast("string") if not isinstance(dtype, _INTEGRAL + _FLOATING + (T.DecimalType,))
             else F.lit(None).cast("string"))
    return F.struct(F.lit(name).alias("columna"), long_v.alias("long_v"),
                    double_v.alias("double_v"), str_v.alias("str_v"))


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per ``(columna, value)``; the value sits in ``long_v``, ``double_v`` or ``str_v``."""
    columns = list(columns or df.columns)
    pairs = df.select(F.explode(F.array(*[_value_struct(df, c) for c in columns])).alias("v"))
    return pairs.groupBy("v.columna", "v.long_v", "v.double_v", "v.str_v").agg(
        F.count(F.lit(1)).alias("n"))


def _value_text(v):
    return F.coalesce(v["long_v"].cast("string"), double_text(v["double_v"]), v["str_v"])


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per listed column with every statistic of the quality report.

    Ties for most and least common go to the smallest value in the column's own type
    (numbers numerically, text in binary order); values are returned as text, doubles in
    shortest round-trip form.  An empty table or an all-null column gives nulls.
    """
    columns = list(columns or df.columns)
    counts = value_counts(df, columns)
    present = F.col("long_v").isNotNull() | F.col("double_v").isNotNull() | F.col("str_v").isNotNull()
    value = F.struct("long_v", "double_v", "str_v")
    stats = counts.groupBy("columna").agg(
        F.sum("n").alias("_total"),
        F.sum(F.when(~present, F.col("n")).otherwise(F.lit(0))).alias("_nulls"),
        F.count(F.when(present, F.lit(1))).alias("_distinct"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("k"), value.alias("v")))).alias("_most"),
        F.min(F.when(present, F.struct(F.col("n").alias("k"), value.alias("v")))).alias("_least"))
    spark = SparkSession.getActiveSession() or df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "columna string, _ord int")
    joined = names.join(F.broadcast(stats), on="columna", how="left")
    # Every column's value counts add up to the row count; an empty table has no groups.
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("bigint")
    nulls = F.coalesce(F.col("_nulls"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("_distinct"), F.lit(0)).cast("bigint")
    return joined.select(
        total.alias("total_registros"), "columna",
        nulls.alias("cantidad_nulos"),
        percentage(nulls, total).alias("porcentaje_nulos"),
        distinct.alias("valores_unicos"),
        percentage(distinct, total).alias("porcentaje_unicos"),
        (total - distinct - F.when(nulls > 0, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("duplicados"),
        _value_text(F.col("_most.v")).alias("registro_mas_comun"),
        _value_text(F.col("_least.v")).alias("registro_menos_comun"),
        "_ord").orderBy("_ord").drop("_ord")


def quality_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The per-column data-quality report over ``columns``."""
    return column_profile(df, columns).select(*REPORT_COLUMNS)


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null (or NaN) cells per column, with the row total and their percentage.

    A single aggregate over the table; no shuffle beyond its one-row result.
    """
    columns = list(columns or df.columns)
    floating = {c for c in columns if isinstance(df.schema[c].dataType, _FLOATING)}
    missing = {c: (F.col(c).isNull() | F.isnan(F.col(c))) if c in floating else F.col(c).isNull()
               for c in columns}
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count(F.when(missing[c], F.lit(1))).alias(f"_n{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    rows = one.select(F.col("_total"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(f"_n{i}").alias("n"), F.lit(i).alias("ord"))
        for i, c in enumerate(columns)])).alias("r"))
    return rows.select(
        F.col("r.columna").alias("columna"), F.col("_total").cast("bigint").alias("total_registros"),
        F.col("r.n").cast("bigint").alias("cantidad_nulos"),
        percentage(F.col("r.n"), F.col("_total")).alias("porcentaje_nulos"), F.col("r.ord")
    ).orderBy("ord").drop("ord")


def top_values(df: DataFrame, column: str, k: int = 10, count_name: str = "frecuencia") -> DataFrame:
    """The ``k`` most frequent non-null values of ``column``, ties to the smaller value.

    Counting is combined map-side and the top ``k`` are taken per partition before the
    final merge, so the result never needs a global sort.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(column).asc()).limit(k)


def frequency_ranking(df: DataFrame, column: str, count_name: str = "frecuencia") -> DataFrame:
    """Every non-null value with its count, dense rank by count and share of counted rows.

    The dense rank is computed over the distinct count values only.  There are at most
    sqrt(2N) of them for N rows (distinct counts c1 < c2 < ... sum to at most N), so
    that small table is ranked in one window and broadcast back with a known bound.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name))
    levels = counts.select(count_name).distinct()
    ranked = levels.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col(count_name).desc())))
    total = counts.agg(F.sum(count_name).alias("t")).first()["t"] or 0
    return (counts.join(F.broadcast(ranked), on=count_name)
            .select(column, count_name, F.col("rank").cast("int").alias("rank"),
                    percentage(F.col(count_name), F.lit(total)).alias("pct")))
