"""Checkpoints that leave nothing else behind."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoenrich.session import checkpoint_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settle(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and delete the shuffle files it took.

    Without that, the shuffles of all earlier steps stay on the executors' disks until the
    driver happens to collect its garbage.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        return rows.select("*").checkpoint()         # a plan takes the setting over when it is made
    finally:
        spark.conf.set(_CLEANUP, before)
