"""Global row numbers, chunks and batches without moving the table into one task.

An unpartitioned window would send every row to a single task.  ``ordered_row_number``
range-partitions the rows on the order key instead, numbers them inside each partition,
and adds each partition's offset -- the running total of the partition sizes, a table
with one row per partition that is small by construction and safe to broadcast.  The
numbered partitions are checkpointed to the shared checkpoint folder first, so the
sizes and the numbers come from the same materialised data even if executors are lost.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from geoenrich.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def ordered_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "row_number",
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n in ascending ``order`` (ties numbered in any order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A per-row tie-breaker lets the range partitioner split runs of equal keys, so a key
    # repeated on a large share of the rows still spreads over many tasks.
    keys = list(order) + [F.col("_tie")]
    ordered = (df.withColumn("_tie", F.monotonically_increasing_id())
               .repartitionByRange(parts, *keys).sortWithinPartitions(*keys).drop("_tie")
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    pid = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    sizes = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT)
    return (ordered.withColumn("_pid", pid)
            .join(F.broadcast(offsets.select("_pid", "_offset")), on="_pid")
            .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
            .drop("_pid", "_offset", "_mid"))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null equals null (a null group is a group of its own)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_r_{k}"])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def split_chunks(points: DataFrame, parts: int = 500, order: Sequence[str] = ("lat", "lon"),
                 number: str | None = None) -> DataFrame:
    """Add ``chunk_id = (number - 1) div max(1, n div parts)`` over points numbered in order.

    The remainder of ``n div parts`` makes extra chunks, so 1,450 points in 500 parts give
    725 chunks of 2.  With ``number``, the 1-based position is kept in that column.
    """
    numbered = ordered_row_number(points, list(order), name="_n")
    n = numbered.agg(F.max("_n").alias("n")).first()["n"] or 0
    size = max(1, int(n) // parts)
    out = numbered.withColumn("chunk_id", F.floor((F.col("_n") - 1) / F.lit(size)).cast("bigint"))
    return out.withColumnRenamed("_n", number) if number else out.drop("_n")


def fixed_batches(points: DataFrame, size: int = 100, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Cut points numbered in ``(lat, lon)`` order into batches of at most ``size``.

    One row per batch: ``batch_id, n_points, geolocations`` (the points as
    ``(latitude, longitude)`` structs, in order).  A batch's group is bounded by ``size``.
    """
    numbered = ordered_row_number(points, [lat, lon], name="_n")
    keyed = numbered.withColumn("batch_id", F.floor((F.col("_n") - 1) / F.lit(size)).cast("bigint"))
    grouped = keyed.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_n"), F.col(lat).alias("latitude"),
                                             F.col(lon).alias("longitude")))).alias("_pts"))
    return grouped.select(
        "batch_id", F.size("_pts").cast("int").alias("n_points"),
        F.transform("_pts", lambda p: F.struct(p["latitude"].alias("latitude"),
                                               p["longitude"].alias("longitude"))).alias("geolocations"))


def _running_scan(group: Sequence[str], value: str, how: str, before: bool):
    """A pass over a sorted partition that adds ``_pid`` and ``_local``: the running value
    within the group, up to the row or (``before``) only from the rows above it.

    Batches are handled one by one.  Only the last group's key and running value pass from
    one to the next, so memory doesn't depend on the size of a partition or a group.
    """
    def scan(batches):
        import numpy as np
        import pandas as pd
        from pyspark import TaskContext

        pid, last, carried = TaskContext.get().partitionId(), None, np.nan
        combine = np.fmax if how == "max" else lambda a, b: np.nansum([a, b], axis=0)
        for frame in batches:
            if frame.empty:
                continue
            values = frame[value].astype("float64")
            keys = [frame[g] for g in group] or [pd.Series(0, index=frame.index)]
            grouped = values.groupby(keys, sort=False, dropna=False)
            number = grouped.ngroup().to_numpy()
            running = (grouped.cummax() if how == "max" else grouped.cumsum()).groupby(number).ffill().to_numpy(copy=True)
            first, final = ([None if pd.isna(k.iloc[i]) else k.iloc[i] for k in keys] for i in (0, -1))
            continues = number == number[0] if first == last else np.zeros(len(frame), dtype=bool)
            running[continues] = combine(running[continues], np.full(continues.sum(), carried))
            local = running
            if before:
                local = np.concatenate([[carried], running[:-1]])
                starts = np.concatenate([[first != last], number[1:] != number[:-1]])
                local[starts] = np.nan
            last, carried = final, running[-1]
            yield frame.assign(_pid=pid, _local=local)
    return scan


def _with_running(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, how: str, before: bool,
                  num_partitions: int | None) -> DataFrame:
    """``df`` with ``_local`` (see ``_running_scan``) and ``_carry`` from the group's earlier slices."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    ordered = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    schema = T.StructType([*ordered.schema.fields, T.StructField("_pid", T.LongType()), T.StructField("_local", T.DoubleType())])
    scanned = ordered.mapInPandas(_running_scan(list(group), value, how, before), schema).checkpoint(eager=True)
    total = F.sum if how == "sum" else F.max
    number = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    slices = scanned.groupBy("_pid", *group).agg(total(number).alias("_slice"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carries = slices.withColumn("_carry", total("_slice").over(earlier)).drop("_slice")
    return join_on_keys(scanned, carries, ["_pid", *group], how="left").withColumn(
        "_local", F.nanvl("_local", F.lit(None).cast("double")))


def ordered_running(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
                    name: str, how: str = "sum", exclusive: bool = False,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the running ``sum`` or ``max`` of ``value`` within each group, in order.

    With ``exclusive`` (sums only) the current row is left out.  Rows are range-partitioned on
    ``group + order``, so a group holding a large share of the rows is spread over many
    tasks; each task scans its slice in order, and the carry from earlier slices of the same
    group comes from a table with one row per (slice, group).  Order keys should be unique
    within a group; ties are scanned in any order.  Missing values count as absent.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    if how == "max" and exclusive:
        raise ValueError("use max_before for the largest value on earlier rows")
    joined = _with_running(df, group, order, value, how, False, num_partitions)
    if how == "sum":
        running = F.coalesce(F.col("_carry"), F.lit(0.0)) + F.coalesce(F.col("_local"), F.lit(0.0))
        if exclusive:
            running = running - F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    else:
        running = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(name, running).drop("_pid", "_local", "_carry")


def max_before(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str,
               name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the largest ``value`` on earlier rows of the same group (null on the first).

    Partitioned and scanned as in ``ordered_running``.
    """
    joined = _with_running(df, group, order, value, "max", True, num_partitions)
    return joined.withColumn(name, F.greatest(F.col("_carry"), F.col("_local"))).drop("_pid", "_local", "_carry")
