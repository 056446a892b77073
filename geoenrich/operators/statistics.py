"""Exact order statistics without collecting a group's values anywhere.

``exact_quantiles`` counts each distinct value per group (a map-side combined
aggregate, so a value repeated on many rows costs one row per task), numbers the
weighted values in order with ``ordered_running`` (range partitioning spreads even a
dominant group over many tasks), and reads off the values around each quantile's
position ``p * (n - 1)``, interpolating linearly between them.

``selected_quantiles`` does the same for whole columns without ordering all their values:
estimates with a known error tell between which two values a quantile lies, and only the
values between these are counted and ordered.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.operators.ordering import join_on_keys, ordered_running


#: An estimated quantile is off by at most this part of the rows.
ESTIMATE_ERROR = 1e-4
#: Values that one task puts in order, about.
SLICE_VALUES = 500_000


def quantile_estimates(value: Column, probs: Sequence[float]) -> Column:
    """An aggregate: for each of ``probs`` a value surely below its quantile and one surely above."""
    around = [min(max(p + side * 3 * ESTIMATE_ERROR, 0.0), 1.0) for p in probs for side in (-1, 1)]
    return F.percentile_approx(value, around, round(1 / ESTIMATE_ERROR))


def selected_quantiles(values: DataFrame, probs: Sequence[float], known: Sequence[tuple]) -> DataFrame:
    """``column, quantile_no, quantile``: exact quantiles of every column, by position of column and of ``probs``.

    ``values`` has double columns without NaN, and ``known`` has for each its number of values, the
    smallest, the greatest and its ``quantile_estimates``.  Columns without values give no rows.
    """
    schema = "column int, quantile_no int, _position double, _below bigint"
    name = values.columns
    spans = [(i, k, p * (count - 1), *estimates[2 * k:2 * k + 2])
             for i, (count, _, _, estimates) in enumerate(known) if count for k, p in enumerate(probs)]
    if not spans:
        return values.sparkSession.createDataFrame([], "column int, quantile_no int, quantile double")
    counts = values.agg(*[f for i, _, _, low, high in spans for f in (
        F.count_if(F.col(name[i]) < low), F.count_if(F.col(name[i]) <= high))]).first()
    below, between = list(counts[::2]), [upto - before for before, upto in zip(counts[::2], counts[1::2])]
    for at, (i, k, position, low, high) in enumerate(spans):
        if not below[at] <= math.floor(position) <= math.ceil(position) < counts[2 * at + 1]:      # as with few values
            spans[at], below[at], between[at] = (i, k, position, *known[i][1:3]), 0, known[i][0]
    inside = F.array_compact(F.array(*[
        F.when(F.col(name[i]).between(low, high), F.struct(F.lit(i).alias("column"), F.lit(k).alias("quantile_no"), F.col(name[i]).alias("_v")))
        for i, k, _, low, high in spans]))
    weighted = values.select(F.explode(inside).alias("_s")).select("_s.*").groupBy("column", "quantile_no", "_v").agg(
        F.count(F.lit(1)).cast("double").alias("_w"))
    ranked = ordered_running(weighted, ["column", "quantile_no"], ["_v"], "_w", "_end", num_partitions=1 + sum(between) // SLICE_VALUES)
    wanted = values.sparkSession.createDataFrame([(i, k, position, before) for (i, k, position, _, _), before in zip(spans, below)], schema)
    end = F.col("_below") + F.col("_end")
    holds = lambda rank: (end - F.col("_w") <= rank) & (rank < end)
    lower, upper = F.floor("_position"), F.ceil("_position")
    picked = ranked.join(F.broadcast(wanted), ["column", "quantile_no"]).where(holds(lower) | holds(upper)).groupBy(
        "column", "quantile_no").agg(F.max(F.when(holds(lower), F.col("_v"))).alias("_a"), F.max(F.when(holds(upper), F.col("_v"))).alias("_b"),
                                     F.first(F.col("_position") - lower).alias("_part"))
    return picked.select("column", "quantile_no", F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(
        F.col("_a") + F.col("_part") * (F.col("_b") - F.col("_a"))).alias("quantile"))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolation quantiles of ``value`` per group (nulls and NaN ignored).

    Returns ``group..., p, quantile`` for groups with at least one value.  For the values
    1, 2, 3, 4, 10 the quartiles are 2, 3 and 4.
    """
    group = list(group)
    v = F.col(value).cast("double")
    present = df.filter(v.isNotNull() & ~F.isnan(v))
    weighted = present.groupBy(*group, v.alias("_v")).agg(F.count(F.lit(1)).cast("double").alias("_w"))
    ranked = ordered_running(weighted, group, ["_v"], "_w", "_end")
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    if group:
        sizes = weighted.groupBy(*group).agg(F.sum("_w").alias("_n"))
        with_n = join_on_keys(ranked, sizes, group)
    else:
        total = weighted.agg(F.sum("_w").alias("n")).first()["n"] or 0.0
        with_n = ranked.withColumn("_n", F.lit(float(total)))
    spans = with_n.select(*group, "_v", (F.col("_end") - F.col("_w")).alias("_lo"), F.col("_end").alias("_hi"),
                          "_n", F.explode(probs_col).alias("p"))
    pos = F.col("p") * (F.col("_n") - 1)
    below, above = F.floor(pos), F.ceil(pos)
    hit_below = (F.col("_lo") <= below) & (below < F.col("_hi"))
    hit_above = (F.col("_lo") <= above) & (above < F.col("_hi"))
    picked = spans.filter(hit_below | hit_above).groupBy(*group, "p").agg(
        F.max(F.when(hit_below, F.col("_v"))).alias("_a"),
        F.max(F.when(hit_above, F.col("_v"))).alias("_b"),
        F.first(pos).alias("_pos"))
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    return picked.select(*group, "p", (F.col("_a") + frac * (F.col("_b") - F.col("_a"))).alias("quantile"))


def exact_median(df: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """The middle value per group (mean of the two middle values for an even count)."""
    return exact_quantiles(df, value, [0.5], group).drop("p").withColumnRenamed("quantile", "median")
