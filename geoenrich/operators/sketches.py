"""Approximate aggregates with stated error bounds, and reproducible sampling."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group_and_total(df: DataFrame, value: str, group: str, name: str,
                                 lg_k: int = 14) -> DataFrame:
    """Distinct ``value`` estimates per ``group`` (null its own group) and overall.

    One HLL sketch per group (relative standard error about 0.8% at ``lg_k`` 14, and exact
    counting while a sketch holds few values); the overall estimate merges the group
    sketches, so the table is read once.  Rows: ``scope`` ('region' or 'all'), the group,
    the estimate.
    """
    per_group = df.groupBy(group).agg(F.hll_sketch_agg(value, lg_k).alias("_sk"))
    groups = per_group.select(F.lit(group).alias("scope"), F.col(group),
                              F.hll_sketch_estimate("_sk").cast("bigint").alias(name))
    total = per_group.agg(F.hll_union_agg("_sk").alias("_sk")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias(group),
        F.hll_sketch_estimate("_sk").cast("bigint").alias(name))
    return groups.unionByName(total)


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna, rank error at most n / ``accuracy``)."""
    aggs = [F.percentile_approx(c, list(probs), accuracy).alias(c) for c in columns]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                           F.col(c).alias("value")).alias("z")) for c in columns])
    return (one.select(F.explode(rows).alias("r"))
            .select("r.column_name", F.explode("r.z").alias("e"))
            .select("column_name", F.col("e.p").alias("p"), F.col("e.value").alias("value")))


def heavy_hitters(df: DataFrame, value: str, k: int = 10, counters: int = 1000) -> DataFrame:
    """Up to ``k`` most frequent values with Misra-Gries estimates.

    Each task keeps at most ``counters`` counters over its rows: after each batch, when
    more are held, all are lowered by the ``counters + 1``-th largest and the empty ones
    dropped; the summaries are merged by summing and subtracting the
    ``counters + 1``-th largest sum.  Every estimate lies between ``c - N / (counters + 1)``
    and the exact count ``c``, and every value with ``c > N / (counters + 1)`` survives.
    Only summaries -- at most ``counters`` rows per task -- are shuffled.
    """
    def summarise(batches):
        import numpy as np
        import pandas as pd
        counts: dict = {}
        for frame in batches:
            for item, n in frame[value].value_counts(sort=False).items():
                counts[item] = counts.get(item, 0) + int(n)
            if len(counts) > counters:
                held = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
                floor = int(np.partition(held, len(held) - counters - 1)[len(held) - counters - 1])
                counts = {key: c - floor for key, c in counts.items() if c > floor}
        yield pd.DataFrame({value: list(counts.keys()), "_c": list(counts.values())})

    summaries = df.select(value).mapInPandas(summarise, f"{value} string, _c long")
    merged = summaries.groupBy(value).agg(F.sum("_c").alias("_c"))
    cut = merged.orderBy(F.col("_c").desc()).limit(counters + 1).collect()
    floor = cut[counters]["_c"] if len(cut) > counters else 0
    kept = (merged.withColumn("estimate", (F.col("_c") - F.lit(floor)).cast("bigint"))
            .filter(F.col("estimate") > 0))
    return kept.orderBy(F.col("estimate").desc(), F.col(value)).limit(k).select(value, "estimate")


def hash_sample(df: DataFrame, key: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of ``key``.

    Unlike ``DataFrame.sample``, the choice does not depend on partitioning or row order,
    so the same seed and input always give the same sample.
    """
    bits = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), F.lit(bits)) / F.lit(float(bits))
    return df.filter(u < F.lit(float(fraction)))
