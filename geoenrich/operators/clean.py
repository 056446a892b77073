"""Cleaning operators for raw coordinate tables.

Each function takes a DataFrame and returns a new one, so a cleaning chain is a single
lazy plan that Catalyst can prune and push into the scan::

    points = raw.transform(drop_nulls, ["lat", "lon"]).transform(drop_duplicates, ["lat", "lon"])
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.geo import UK_BOX, BoundingBox
from geoenrich.functions.values import is_present

#: Type names accepted by ``cast_columns`` besides Spark's own; 'float' is a 64-bit double.
TYPE_ALIASES = {"float": "double", "float64": "double", "int64": "bigint", "str": "string",
                "object": "string", "int": "bigint"}


def require_dataframe(df: object) -> DataFrame:
    """Reject anything that is not a Spark DataFrame with a TypeError."""
    if not isinstance(df, DataFrame):
        raise TypeError(f"expected a pyspark DataFrame, got {type(df).__name__}")
    return df


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) value in any of ``columns``; default every column."""
    require_dataframe(df)
    return df.dropna(how="any", subset=list(columns) if columns else None)


def drop_duplicates(df: DataFrame, key: Sequence[str] | None = None,
                    order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``key`` (the whole row by default).

    Nulls equal nulls and NaN equals NaN.  With ``order``, the kept row is the one with the
    smallest ``order`` values; it is chosen by a ``min`` aggregate, which is combined map-side,
    so a key holding a large share of the rows never gathers in one task.
    """
    require_dataframe(df)
    if not order:
        return df.dropDuplicates(list(key)) if key else df.dropDuplicates()
    key = list(key) if key else list(df.columns)
    payload = [c for c in df.columns if c not in key]
    first = F.struct(*[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)],
                     *[F.col(c) for c in payload])
    kept = df.groupBy(*key).agg(F.min(first).alias("_first"))
    return kept.select(*key, *[F.col(f"_first.{c}").alias(c) for c in payload]).select(*df.columns)


def _strict_cast(col: Column, name: str, type_name: str) -> Column:
    casted = col.try_cast(type_name)
    failure = F.raise_error(F.concat(F.lit(f"cannot cast column {name} to {type_name}: "),
                                     col.cast("string")))
    return F.when(col.isNotNull() & casted.isNull(), failure).otherwise(casted)


def cast_columns(df: DataFrame, conversions: Mapping[str, str]) -> DataFrame:
    """Cast columns by a name-to-type map; a value that cannot be cast fails the job.

    'float' means a 64-bit double, so 60.9 and -8.6 keep their exact values.
    """
    require_dataframe(df)
    present = {c: TYPE_ALIASES.get(t, t) for c, t in conversions.items() if c in df.columns}
    return df.withColumns({c: _strict_cast(F.col(c), c, t) for c, t in present.items()})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old-to-new map; names the table lacks are ignored."""
    require_dataframe(df)
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def project_coordinates(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Keep only the coordinate pair, so that no other column reaches a lookup."""
    require_dataframe(df)
    return df.select(lat, lon)


def bbox_filter(df: DataFrame, box: BoundingBox = UK_BOX, lat: str = "lat",
                lon: str = "lon") -> DataFrame:
    """Keep rows inside the inclusive box; null or NaN coordinates never pass."""
    require_dataframe(df)
    return df.filter(box.contains(F.col(lat), F.col(lon)))


def clean_chain(df: DataFrame) -> DataFrame:
    """The project's cleaning order over raw ``lat``/``lon``.

    Drop nulls, drop duplicate pairs, cast to double and rename to latitude/longitude.
    Any other input columns are dropped; no box filter is applied.
    """
    require_dataframe(df)
    return (df.select("lat", "lon")
            .transform(drop_nulls, ["lat", "lon"])
            .transform(drop_duplicates, ["lat", "lon"])
            .transform(cast_columns, {"lat": "float", "lon": "float"})
            .transform(rename_columns, {"lat": "latitude", "lon": "longitude"}))


def present_points(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Rows whose coordinates are both present (not null, not NaN)."""
    return df.filter(is_present(F.col(lat)) & is_present(F.col(lon)))


def clean_points(rows: DataFrame, box: BoundingBox | None = UK_BOX, lat: str = "lat",
                 lon: str = "lon") -> DataFrame:
    """Distinct usable ``(lat, lon)`` pairs inside ``box``: the points a run enriches.

    The filter runs before the distinct, so it is pushed into the scan, and the distinct is
    combined map-side, so a coordinate repeated on many rows costs one shuffled row per task.
    """
    pts = present_points(rows.select(F.col(lat).alias("lat"), F.col(lon).alias("lon")))
    if box is not None:
        pts = pts.filter(box.contains(F.col("lat"), F.col("lon")))
    return pts.distinct()


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping repeats; missing columns are filled with null."""
    frames = [require_dataframe(f) for f in frames]
    if not frames:
        raise ValueError("union_by_name needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
