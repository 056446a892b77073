"""Streaming enrichment: size of micro-batches, and restarts from the checkpoint."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoenrich.session import run_folder
from geoenrich.streaming import enrichment


def _add_files(points, source, names):
    for name in names:
        points.where(F.col("source_file") == name).drop("source_file").coalesce(1).write.parquet(f"{source}/source_file={name}")


@pytest.fixture
def stream(spark):
    """Made-up points in eight files, each point in two of them, and a list with one postcode."""
    points = spark.range(80).select((F.lit(51.5) + (F.col("id") % 40) * 0.0001).alias("lat"), F.lit(-0.1).alias("lon"), F.lit(None).cast(
        "timestamp").alias("captured_at"), F.col("id").alias("line_no"), F.concat(F.lit("f"), F.floor(F.col("id") / 10)).alias("source_file"))
    postcodes = spark.createDataFrame([("QA1 0AA", "District", "Region", 51.5, -0.1)],
                                      "postcode string, admin_district string, region string, latitude double, longitude double")
    base = run_folder(spark, "stream-test")

    def run(**options):
        enrichment.run_to_completion(enrichment.enrich_stream(spark, f"{base}/in", postcodes, f"{base}/out", f"{base}/checkpoint", **options))
        return spark.read.parquet(f"{base}/out")
    return points, f"{base}/in", run


def test_small_files_share_a_batch(stream):
    points, source, run = stream
    _add_files(points, source, [f"f{i}" for i in range(8)])
    out = run()
    assert out.where("lat IS NOT NULL").select("batch_id").distinct().count() == 1
    assert out.count() == 40 and out.where("postcode IS NOT NULL").count() > 0


def test_restart_takes_the_new_files_in_one_batch(stream):
    points, source, run = stream
    _add_files(points, source, [f"f{i}" for i in range(3)])
    first = run().select("lat").collect()
    _add_files(points, source, [f"f{i}" for i in range(3, 8)])
    out = run()
    assert len(first) == 30 and out.where("lat IS NOT NULL").groupBy("batch_id").count().count() == 2
    assert out.count() == out.select("lat").distinct().count() == 40
