"""Numbers from 0 within groups, where one group may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Parts into which every group is cut; each is sorted by itself.
PARTS = 64


def number_within(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str, parts: int = PARTS) -> DataFrame:
    """Add ``name``: 0, 1, ... without gaps within each ``group``.

    ``rows`` should be checkpointed, since it is read twice.  The table of part sizes that
    is sent to all tasks has at most ``parts`` rows for each group, so groups must be few;
    group columns must not be null.
    """
    cut = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = cut.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, "_part").orderBy(*order)
    return cut.withColumn("_row", F.row_number().over(inside)).join(F.broadcast(offsets), [*group, "_part"]).select(
        *[cut[c] for c in rows.columns], (F.col("_before") + F.col("_row") - 1).alias(name))
