"""Column profiles: overview, numeric summary, histograms, density curves, skewness and
correlations -- the numbers behind an exploratory notebook, computed as tables.

Everything is an aggregate over the whole table; values are never collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoenrich.functions.values import is_floating, nan_to_null, round_half_even
from geoenrich.operators.quality import column_profile
from geoenrich.operators.statistics import quantile_estimates, selected_quantiles

QUARTILES = (0.25, 0.5, 0.75)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def _value(df: DataFrame, name: str):
    col = F.col(name)
    return nan_to_null(col.cast("double")) if is_floating(df.schema[name].dataType) else col.cast("double")


def _melt(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, v``: one row per present value of each listed column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _value(df, c).alias("v")) for c in columns])
    return df.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.v").filter(F.col("v").isNotNull())


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, table totals and present cells."""
    fields = df.schema.fields
    present = [F.count(_value(df, f.name) if is_floating(f.dataType) else F.col(f.name)).alias(f"_c{i}")
               for i, f in enumerate(fields)]
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *present)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                              F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"_c{i}").alias("non_null")) for i, f in enumerate(fields)])
    return one.select(F.col("_rows"), F.explode(rows).alias("r")).select(
        F.col("r.position").cast("int").alias("position"), "r.column_name", "r.data_type",
        F.col("_rows").cast("bigint").alias("n_rows"), F.lit(len(fields)).cast("int").alias("n_columns"),
        F.col("r.non_null").cast("bigint").alias("non_null"))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column.

    One aggregate gives everything but the quartiles, and estimates these; only the values
    around the estimates are then counted and put in order.
    """
    columns = list(columns or numeric_columns(df))
    values = df.select(*[_value(df, c).alias(f"c{i}") for i, c in enumerate(columns)])
    aggregates = [f(f"c{i}") for i in range(len(columns))
                  for f in (F.count, F.avg, F.stddev_samp, F.min, F.max, lambda c: quantile_estimates(F.col(c), QUARTILES))]
    one = values.agg(*aggregates).first()
    rows = [one[6 * i:6 * i + 6] for i in range(len(columns))]
    quartiles = selected_quantiles(values, QUARTILES, [(row[0], row[3], row[4], row[5]) for row in rows])
    wide = quartiles.groupBy("column").agg(
        *[F.max(F.when(F.col("quantile_no") == k, F.col("quantile"))).alias(name) for k, name in enumerate(("q25", "q50", "q75"))])
    moments = df.sparkSession.createDataFrame(
        [(i, c, row[0], row[1], row[2] if row[0] >= 2 else None, row[3], row[4]) for i, (c, row) in enumerate(zip(columns, rows))],
        "column int, column_name string, count bigint, mean double, std double, min double, max double")
    return moments.join(wide, "column", "left").orderBy("column").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def _sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _melt(df, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"),
        F.stddev_samp("v").alias("s"))


def histogram(df: DataFrame, columns: Sequence[str] | None = None, bins: int | None = None) -> DataFrame:
    """Equal-width bin counts per column, empty bins included.

    ``bins`` defaults to Sturges' rule, ``ceil(log2(n)) + 1``; bin k covers
    ``[min + (k-1)w, min + kw)`` and the last bin also holds the maximum.  A constant
    column has one bin.
    """
    columns = list(columns or double_columns(df))
    stats = _sizes(df, columns)
    n_bins = F.lit(bins) if bins else (F.ceil(F.log2(F.col("n"))) + 1)
    stats = stats.withColumn("b", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(n_bins).cast("int"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.col("b"))
    melted = _melt(df, columns).join(F.broadcast(stats.select("column_name", "lo", "w", "b")), "column_name")
    k = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1, F.col("b"))).cast("int")
    counts = melted.groupBy("column_name", k.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.col("b"))).alias("bin"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def kernel_density(df: DataFrame, columns: Sequence[str] | None = None, points: int = 200,
                   bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density per column on ``points`` grid points from min - 3h to max + 3h.

    ``h`` defaults to Scott's rule, ``s * n^(-1/5)``.  Each distinct value is weighted by
    its count, so repeated values are scored once.  A task adds its values up into one vector of
    grid sums per column, and only these leave it.  Columns with s = 0 or n < 2 give no rows.
    """
    columns = list(columns or double_columns(df))
    stats = _sizes(df, columns).filter((F.col("n") >= 2) & (F.col("s") > 0))
    h = F.lit(bandwidth) if bandwidth else F.col("s") * F.pow(F.col("n"), F.lit(-0.2))
    stats = stats.withColumn("h", h).withColumn("start", F.col("lo") - 3 * F.col("h")).withColumn(
        "step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / F.lit(points - 1))
    weighted = _melt(df, columns).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    grids = {r["column_name"]: (r["start"] + np.arange(points) * r["step"], r["h"], r["n"]) for r in stats.collect()}

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {column: np.zeros(points) for column in grids}
        for batch in batches:
            for column, values in batch.groupby("column_name"):
                if column in grids:
                    x, width, _ = grids[column]
                    z = (x[:, None] - values["v"].to_numpy()) / width
                    sums[column] += np.exp(-z * z / 2) @ values["c"].to_numpy()
        for column, total in sums.items():
            x, width, n = grids[column]
            yield pd.DataFrame({"column_name": column, "grid_index": np.arange(points), "x": x,
                                "density": total / (width * math.sqrt(2 * math.pi) * n)})

    parts = weighted.mapInPandas(add_up, "column_name string, grid_index int, x double, density double")
    return parts.groupBy("column_name", "grid_index", "x").agg(F.sum("density").alias("density"))


def skewness(df: DataFrame, columns: Sequence[str] | None = None, digits: int = 2) -> DataFrame:
    """Bias-corrected sample skewness, ``g1 * sqrt(n(n-1)) / (n-2)``, rounded half-even.

    0 for a constant column, null when n < 3.
    """
    columns = list(columns or double_columns(df))
    stats = _melt(df, columns).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.skewness("v").alias("g1"), F.stddev_pop("v").alias("sd"))
    n = F.col("n").cast("double")
    corrected = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    value = (F.when(F.coalesce("n", F.lit(0)) < 3, F.lit(None).cast("double"))
             .when((F.col("sd") == 0) | F.col("g1").isNull() | F.isnan(F.col("g1")), F.lit(0.0))
             .otherwise(round_half_even(corrected, digits)))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _ord int")
    return names.join(stats, "column_name", "left").select("column_name", value.alias("skewness"), "_ord") \
        .orderBy("_ord").drop("_ord")


def _pair_sums(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Per pair of columns, over the rows that have both: their number, the sums of the first and of
    the second column, of their squares and of their product, all as distances from ``centre``."""
    present = (~np.isnan(x)).astype("float64")
    near = np.where(np.isfinite(x), x - centre, 0.0)
    sums, squares = near.T @ present, (near * near).T @ present
    return np.stack([present.T @ present, sums, sums.T, squares, squares.T, near.T @ near])


def _pair_ranges(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``[i, j]``: least and greatest value of column i over the rows that also have column j."""
    low, high = np.full((x.shape[1],) * 2, np.inf), np.full((x.shape[1],) * 2, -np.inf)
    patterns, used = np.unique(~np.isnan(x), axis=1, return_inverse=True)         # most columns miss the same rows, or none
    for k in range(patterns.shape[1]):
        rows, columns = x[patterns[:, k]], np.flatnonzero(used.ravel() == k)
        low[:, columns] = np.fmin.reduce(rows, axis=0, initial=np.inf)[:, None]
        high[:, columns] = np.fmax.reduce(rows, axis=0, initial=-np.inf)[:, None]
    return low, high


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation for every ordered pair of numeric columns, diagonal included.

    Each pair uses the rows where both values are present; null with fewer than 2 such
    rows or a constant column, NaN with an infinite value; exactly 1.0 on the diagonal otherwise.
    A task adds its rows up into one matrix of sums for all pairs, and only these leave it.
    """
    columns = list(columns or numeric_columns(df))
    size = len(columns)
    values = df.select(*[_value(df, c).alias(f"c{i}") for i, c in enumerate(columns)])
    finite = [F.avg(F.when(F.abs(c) < float("inf"), F.col(c))) for c in values.columns]
    centre = np.array([mean or 0.0 for mean in values.agg(*finite).first()])
    first, second = np.triu_indices(size)
    names = ["n", "sa", "sb", "saa", "sbb", "sab"]
    ranges = ["low_a", "high_a", "low_b", "high_b"]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, low, high = np.zeros((6, size, size)), np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            x = batch.to_numpy(dtype="float64")
            if len(x):
                sums += _pair_sums(x, centre)
                least, greatest = _pair_ranges(x)
                low, high = np.minimum(low, least), np.maximum(high, greatest)
        found = dict(zip(names, sums[:, first, second])) | dict(zip(ranges, (
            low[first, second], high[first, second], low[second, first], high[second, first])))
        yield pd.DataFrame({"a": first, "b": second} | found)

    parts = values.mapInPandas(add_up, "a int, b int, " + ", ".join(f"{name} double" for name in names + ranges))
    one = parts.groupBy("a", "b").agg(*[F.sum(name).alias(name) for name in names],
                                      *[(F.min if name.startswith("low") else F.max)(name).alias(name) for name in ranges])
    n = F.col("n")
    spread = F.sqrt(F.greatest(F.col("saa") - F.col("sa") * F.col("sa") / n, F.lit(0.0))) * F.sqrt(
        F.greatest(F.col("sbb") - F.col("sb") * F.col("sb") / n, F.lit(0.0)))
    ratio = F.try_divide(F.col("sab") - F.col("sa") * F.col("sb") / n, spread)
    infinite = F.greatest(F.abs("low_a"), F.abs("high_a"), F.abs("low_b"), F.abs("high_b")) == float("inf")
    corr = F.when((n >= 2) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b")),
                  F.when(infinite, F.lit(float("nan"))).when(F.col("a") == F.col("b"), F.lit(1.0))
                  .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), ratio))))
    one = one.where("n > 0").select("a", "b", corr.alias("corr"), n.cast("bigint").alias("n_pairs"))

    label = F.array(*[F.lit(c) for c in columns])
    pairs = df.sparkSession.range(size * size).select(
        F.floor(F.col("id") / size).cast("int").alias("_i"), (F.col("id") % size).cast("int").alias("_j"))
    return pairs.join(one, (F.least("_i", "_j") == F.col("a")) & (F.greatest("_i", "_j") == F.col("b")), "left").select(
        F.get(label, "_i").alias("col_a"), F.get(label, "_j").alias("col_b"), "corr",
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"))


def profile_report(df: DataFrame) -> DataFrame:
    """One row per column: type, present and distinct counts, most common value, numeric
    summary, skewness and the column it correlates with most strongly."""
    overview = table_overview(df)
    quality = column_profile(df).select(
        F.col("columna").alias("column_name"), F.col("valores_unicos").alias("n_distinct"),
        F.col("porcentaje_unicos").alias("pct_distinct"), F.col("porcentaje_nulos").alias("pct_missing"),
        F.col("registro_mas_comun").alias("most_common"))
    numeric = describe_numeric(df).drop("count")
    skew = skewness(df, numeric_columns(df))
    corr = correlation_matrix(df).filter((F.col("col_a") != F.col("col_b")) & F.col("corr").isNotNull())
    strongest = corr.groupBy(F.col("col_a").alias("column_name")).agg(
        F.max(F.struct(F.abs("corr").alias("a"), F.col("corr").alias("c"), F.col("col_b").alias("b"))).alias("_s"))
    return (overview.join(quality, "column_name", "left").join(numeric, "column_name", "left")
            .join(skew, "column_name", "left").join(strongest, "column_name", "left")
            .select("position", "column_name", "data_type", "n_rows", "non_null", "pct_missing", "n_distinct",
                    "pct_distinct", "most_common", "mean", "std", "min", "q25", "q50", "q75", "max", "skewness",
                    F.col("_s.b").alias("most_correlated_with"), F.col("_s.c").alias("correlation"))
            .orderBy("position"))
