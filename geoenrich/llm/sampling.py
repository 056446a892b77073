"""Bounded samples that are the same in every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draw_rows(rows: DataFrame, most: int, *key: str) -> DataFrame:
    """At most ``most`` rows: those whose ``key`` has the smallest hashes.

    Rows are counted first, so that a threshold leaves little more than the sample to be sorted.
    ``rows`` is read twice; ``key`` should tell rows apart.
    """
    share = min(1.0, 1.2 * most / max(1, rows.count()))
    by_hash = F.xxhash64(*key)
    threshold = min(2**63 - 1, int(share * 2**64) - 2**63)
    return rows.where(by_hash <= F.lit(threshold)).orderBy(by_hash, *key).limit(most)
