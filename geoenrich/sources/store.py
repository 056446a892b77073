"""The results table: enriched rows in their stored shape, with serial ids.

The table lives in a Parquet folder that is only ever appended to.  New rows get ids
after the largest stored id in a stated order, numbered without a single-partition
window (``ordered_row_number``), and are validated against the column limits before
anything is written.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.operators.ordering import ordered_row_number
from geoenrich.sources.tables import STORE_COLUMNS, STORE_SCHEMA

#: Column limits of the stored table.
MAX_POSTCODE_CHARS = 12
MAX_DESCRIPTION_CHARS = 20


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; an absent table reads as empty."""
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(path).select(*STORE_COLUMNS)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], STORE_SCHEMA)


def violations(rows: DataFrame) -> Column:
    """A description of the first broken limit of a row, or null when it is valid."""
    return (F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("null lat or lon"))
            .when(F.length("postcode") > MAX_POSTCODE_CHARS,
                  F.lit(f"postcode longer than {MAX_POSTCODE_CHARS} characters"))
            .when(F.length("descripcion_estado") > MAX_DESCRIPTION_CHARS,
                  F.lit(f"descripcion_estado longer than {MAX_DESCRIPTION_CHARS} characters")))


def validate(rows: DataFrame) -> None:
    """Raise ValueError if any row breaks the stored table's limits (one aggregate)."""
    bad = rows.select(violations(rows).alias("v")).filter(F.col("v").isNotNull())
    first = bad.groupBy("v").agg(F.count(F.lit(1)).alias("n")).collect()
    if first:
        detail = ", ".join(f"{r['n']} rows with {r['v']}" for r in first)
        raise ValueError(f"rows break the results table's limits: {detail}")


def shape_for_store(enriched: DataFrame, first_id: int, order: Sequence[str | Column],
                    created_at: Column | None = None) -> DataFrame:
    """Enriched rows in stored shape: ids ``first_id, first_id + 1, ...`` in ``order``,
    matched position renamed ``result_lat``/``result_lon`` and an insert time."""
    numbered = ordered_row_number(enriched, list(order), name="_n")
    stamp = created_at if created_at is not None else F.current_timestamp()
    return numbered.select(
        (F.col("_n") + F.lit(first_id - 1)).cast("bigint").alias("id"),
        "lat", "lon", "postcode", "admin_district", "region",
        F.col("latitude").alias("result_lat"), F.col("longitude").alias("result_lon"),
        F.col("estado_api").cast("bigint").alias("estado_api"), "descripcion_estado",
        stamp.alias("created_at"))


def next_id(store: DataFrame) -> int:
    value = store.agg(F.max("id").alias("m")).first()["m"]
    return 1 if value is None else int(value) + 1


def new_store_rows(enriched: DataFrame, store: DataFrame,
                   order: Sequence[str] = ("lat", "lon"), number: str | None = None) -> DataFrame:
    """Validated stored-shape rows for enriched points not yet in ``store``.

    ``number``, when given, names a column already holding each row's 1-based position in
    ``order``; if no row is already stored, ids follow it directly and the rows need no
    second numbering pass.
    """
    keys = store.select("lat", "lon").distinct()
    fresh = enriched.join(keys, on=["lat", "lon"], how="left_anti")
    first_id = next_id(store)
    if number is not None:
        stats = fresh.agg(F.count(F.lit(1)).alias("n"), F.max(number).alias("top"),
                          F.count(violations(fresh)).alias("bad")).first()
        if stats["bad"]:
            validate(fresh)
        if stats["n"] == (stats["top"] or 0):
            return fresh.select(
                (F.col(number) + F.lit(first_id - 1)).cast("bigint").alias("id"),
                "lat", "lon", "postcode", "admin_district", "region",
                F.col("latitude").alias("result_lat"), F.col("longitude").alias("result_lon"),
                F.col("estado_api").cast("bigint").alias("estado_api"), "descripcion_estado",
                F.current_timestamp().alias("created_at"))
    else:
        validate(fresh)
    return shape_for_store(fresh, first_id, [F.col(c).asc_nulls_first() for c in order])


def append_store(rows: DataFrame, path: str) -> None:
    """Append stored-shape rows to the table at ``path`` (created if absent)."""
    rows.select(*STORE_COLUMNS).write.mode("append").parquet(path)


def keyed_copy(store: DataFrame, path: str, keys: Sequence[str], files: int | None = None) -> None:
    """Write a copy of the table range-partitioned and sorted by ``keys``.

    Each file then covers a narrow key range, and Parquet min/max statistics let a
    pushed-down equality filter skip every other file and row group.
    """
    parts = files or int(store.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id breaks ties, so rows sharing a hot key spread over several files in order.
    order = list(keys) + (["id"] if "id" in store.columns and "id" not in keys else [])
    (store.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(path))
