"""Running reports over streams: error counts per hour, top postcodes, points per day."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geoenrich.functions.values import utc_hour
from geoenrich.sources import error_log

#: Raw error-log lines.
LOG_LINES_SCHEMA = "log_file string, line_no bigint, line string"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def error_counts_stream(spark: SparkSession, source: str, sink: str, quarantine: str, checkpoint: str,
                        available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Running counts of logged errors per UTC hour of log time and error kind.

    Lines are parsed as the batch reader does; broken lines are appended to
    ``quarantine``.  Every record counts, however late it arrives, so the aggregate keeps
    one state row per (hour, kind) and the sink is rewritten with the full counts after
    each micro-batch.
    """
    lines = spark.readStream.schema(LOG_LINES_SCHEMA).format(file_format).load(source)
    split = error_log.split_lines(lines)

    def keep_quarantine(batch: DataFrame, batch_id: int) -> None:
        (batch.filter(F.col("broken")).select("log_file", "line_no", "line")
         .write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}"))

    broken_query = (_trigger(split.writeStream.foreachBatch(keep_quarantine)
                             .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine"), available_now)
                    .start())
    records, _ = error_log.parse_log(lines)
    counts = records.groupBy(utc_hour(F.col("logged_at")).alias("window_start"),
                             error_log.error_kind(F.col("error")).alias("kind")).agg(
        F.count(F.lit(1)).alias("n_errors"))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    query = (_trigger(counts.writeStream.outputMode("complete").foreachBatch(write_counts)
                      .option("checkpointLocation", f"{checkpoint.rstrip('/')}/counts"), available_now).start())
    if available_now:
        broken_query.awaitTermination()
    return query


def top_postcodes_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, schema: str,
                         k: int = 10, available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Keep the ``k`` most frequent postcodes of arriving result rows up to date.

    One state row per postcode holds its running count; after each micro-batch the
    current top ``k`` (ties to the smaller postcode) replaces the sink.
    """
    rows = spark.readStream.schema(schema).format(file_format).load(source)
    counts = rows.filter(F.col("postcode").isNotNull()).groupBy("postcode").agg(
        F.count(F.lit(1)).alias("frecuencia"))

    def write_top(batch: DataFrame, batch_id: int) -> None:
        (batch.orderBy(F.col("frecuencia").desc(), F.col("postcode")).limit(k)
         .write.mode("overwrite").parquet(sink))

    return (_trigger(counts.writeStream.outputMode("complete").foreachBatch(write_top)
                     .option("checkpointLocation", checkpoint), available_now).start())


def points_per_window_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, schema: str,
                             window: str = "1 day", watermark: str = "2 days", available_now: bool = True,
                             file_format: str = "parquet") -> StreamingQuery:
    """Recorded points per event-time window; read them with ``window_counts``.

    Each micro-batch adds one small table of counts per window.  Rows recorded more than
    ``watermark`` before the latest one of earlier batches are late: they don't change
    windows already reported, but are kept as they are below ``<sink>/late``.  Counts and
    late rows together account for every row with a time, and a replayed batch replaces
    its own output.
    """
    rows = spark.readStream.schema(schema).format(file_format).load(source)
    sink = sink.rstrip("/")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        latest = _window_batches(spark, sink).where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        timed = batch.filter(F.col("captured_at").isNotNull())
        late = F.lit(False) if latest is None else F.col("captured_at") < F.lit(latest) - F.expr(f"INTERVAL {watermark}")
        if latest is not None:
            timed.filter(late).write.mode("overwrite").parquet(f"{sink}/late/batch_id={batch_id}")
        (timed.filter(~late).groupBy(F.window("captured_at", window).alias("w")).agg(
            F.count(F.lit(1)).alias("n_points"),
            F.count(F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.lit(1))).alias("n_with_position"),
            F.max("captured_at").alias("latest"))
         .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_points", "n_with_position", "latest")
         .write.mode("overwrite").parquet(f"{sink}/counts/batch_id={batch_id}"))

    return _trigger(rows.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint), available_now).start()


_WINDOW_SCHEMA = ("window_start timestamp, window_end timestamp, n_points bigint, n_with_position bigint, latest timestamp, "
                  "batch_id bigint")


def _window_batches(spark: SparkSession, sink: str) -> DataFrame:
    try:
        return spark.read.schema(_WINDOW_SCHEMA).parquet(f"{sink.rstrip('/')}/counts")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _WINDOW_SCHEMA)


def window_counts(spark: SparkSession, sink: str) -> DataFrame:
    """``window_start, window_end, n_points, n_with_position`` over all batches so far."""
    return _window_batches(spark, sink).groupBy("window_start", "window_end").agg(
        F.sum("n_points").alias("n_points"), F.sum("n_with_position").alias("n_with_position"))
