"""Streaming enrichment: each new clean point gets its nearest postcode once.

Points are deduplicated with streaming state (``dropDuplicates`` on ``(lat, lon)``),
kept in the checkpoint, so a point repeated in a later file is never enriched again.
Each micro-batch is matched against the broadcast grid index and written to its own
``batch_id=<n>`` folder with overwrite, so a micro-batch replayed after a failure
replaces its own output instead of adding to it: the sink holds every point exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoenrich.functions.geo import UK_BOX, BoundingBox
from geoenrich.functions.values import is_present
from geoenrich.operators import spatial
from geoenrich.plans.jobs import nearest_as_enriched
from geoenrich.sources.tables import ENRICHED_COLUMNS, ENRICHED_SCHEMA, POINT_ROWS_SCHEMA

#: Size of the files that one micro-batch takes.
BATCH_BYTES = 1 << 30


def enrich_stream(spark: SparkSession, source: str, gazetteer: DataFrame, sink: str, checkpoint: str,
                  schema: str = POINT_ROWS_SCHEMA, box: BoundingBox = UK_BOX, radius_m: float = 100.0,
                  files_per_batch: int | None = None, available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Start the streaming enrichment of point files arriving in ``source``.

    Files are read with the declared ``schema``, oldest first.  A micro-batch takes waiting files up
    to ``BATCH_BYTES``, or ``files_per_batch`` of them where given: its fixed costs are the state of
    all partitions and the postcode list, so many small files should share one.  Returns the running
    query (already stopped when ``available_now`` and awaited by the caller).
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    index = spatial.build_index(gazetteer, radius_m)
    cells = index.cells.cache()
    index = spatial.CellIndex(cells=cells, grid=index.grid, broadcast=index.broadcast, radius_m=radius_m)
    points = (spark.readStream.schema(schema).option(*limit)
              .format(file_format).load(source)
              .filter(is_present(F.col("lat")) & is_present(F.col("lon")))
              .filter(box.contains(F.col("lat"), F.col("lon")))
              .select("lat", "lon")
              .dropDuplicates(["lat", "lon"]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        enriched = nearest_as_enriched(batch, gazetteer, radius_m, index=index)
        enriched.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")

    writer = points.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_enriched(spark: SparkSession, sink: str) -> DataFrame:
    """Everything the streaming enrichment has appended so far."""
    try:
        return spark.read.schema(ENRICHED_SCHEMA + ", batch_id bigint").parquet(sink).select(*ENRICHED_COLUMNS)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], ENRICHED_SCHEMA)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
