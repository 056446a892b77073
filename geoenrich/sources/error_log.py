"""The lookup error log: JSON Lines records of failed or empty lookups.

Writers append one JSON object per line.  Concurrent writers without a lock can glue two
objects onto one line or cut one short, so reading the log splits lines into complete
objects and sends any line with text outside complete objects to a quarantine, whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions.values import from_epoch_seconds, nan_to_null

#: A record as written: the point, the error text and epoch seconds.
RECORD_SCHEMA = "lat double, lon double, error string, timestamp double"

# A non-finite number token after a colon, comma or bracket.
_NON_FINITE = r"([:,\[]\s*)(?:NaN|-?Infinity)"

# One flat JSON object: any run of non-brace, non-quote characters or quoted strings.
# Possessive repetitions keep the matcher's stack flat, however long a text is.
_OBJECT_PATTERN = r'\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}'


def append_records(records: DataFrame, path: str) -> None:
    """Append ``lat, lon, error, timestamp`` records as JSON Lines; never rewrites."""
    records.select("lat", "lon", "error", "timestamp").write.mode("append").json(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The logged records; an absent log reads as empty."""
    try:
        return spark.read.schema(RECORD_SCHEMA).json(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD_SCHEMA)


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify raw log lines: adds ``objects`` (the complete objects on the line, in
    order) and ``broken`` (text outside complete objects, or an object that does not
    parse).  Empty lines have no objects and are not broken."""
    line = F.col(line_col)
    objects = F.regexp_extract_all(line, F.lit(_OBJECT_PATTERN), 0)
    residue = F.trim(F.regexp_replace(line, _OBJECT_PATTERN, ""))
    # Loggers write NaN and Infinity for non-finite floats; they are valid records here.
    unparsable = F.exists(objects, lambda o: F.json_object_keys(
        F.regexp_replace(o, _NON_FINITE, "$1null")).isNull())
    return (lines.withColumn("objects", F.coalesce(objects, F.array().cast("array<string>")))
            .withColumn("broken", (F.coalesce(residue, F.lit("")) != "") | F.coalesce(unparsable, F.lit(False))))


def parse_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records and quarantined lines from a table of raw log lines.

    ``lines`` has ``log_file, line_no, line``.  Records: ``log_file, line_no, obj_index``
    (1-based), ``lat, lon`` (NaN read as null), ``error`` and ``logged_at``.  Quarantine:
    ``log_file, line_no, line`` of every broken line.
    """
    split = split_lines(lines)
    good = split.filter(~F.col("broken"))
    records = (good.select("log_file", "line_no", F.posexplode("objects").alias("_i", "_o"))
               .select("log_file", "line_no", (F.col("_i") + 1).cast("int").alias("obj_index"),
                       F.from_json("_o", RECORD_SCHEMA).alias("r"))
               .select("log_file", "line_no", "obj_index",
                       nan_to_null(F.col("r.lat")).alias("lat"),
                       nan_to_null(F.col("r.lon")).alias("lon"),
                       F.col("r.error").alias("error"),
                       from_epoch_seconds(F.col("r.timestamp")).alias("logged_at")))
    quarantine = split.filter(F.col("broken")).select("log_file", "line_no", "line")
    return records, quarantine


def error_kind(error) -> "F.Column":
    """The error text up to its first colon, trimmed (the whole text if it has none)."""
    return F.trim(F.split(error, ":", 2).getItem(0))
