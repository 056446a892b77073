"""Chunk files: the unit in which enrichment results are saved and resumed.

A chunk folder is one CSV dataset partitioned by ``chunk_file`` (``chunk_<n>.csv``), so a
job appends many chunks in one write, a reader gets every chunk with its name through
partition discovery, and a chunk can be read alone through partition pruning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.sources.csv_io import READ_OPTIONS
from geoenrich.sources.tables import ENRICHED_COLUMNS, ENRICHED_SCHEMA

#: CSV options that keep text exactly as written, spaces included, and double the quotes in it.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def chunk_number(chunk_file: Column) -> Column:
    """The number in a chunk file name (``chunk_12.csv`` gives 12); null without one."""
    digits = F.regexp_extract(chunk_file, r"(\d+)(?!.*\d)", 1)
    return F.when(digits != "", digits.cast("bigint"))


def chunk_name(number: Column) -> Column:
    return F.concat(F.lit("chunk_"), number.cast("string"), F.lit(".csv"))


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved chunk row with its ``chunk_file``; an absent folder reads as empty."""
    schema = "chunk_file string, " + ENRICHED_SCHEMA
    try:
        df = (spark.read.options(**READ_OPTIONS).schema(ENRICHED_SCHEMA + ", chunk_file string")
              .option("basePath", folder).csv(folder))
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.select("chunk_file", *ENRICHED_COLUMNS)


def write_chunks(rows: DataFrame, folder: str) -> None:
    """Append rows that carry ``chunk_file`` as chunk files (one folder per chunk)."""
    (rows.select(*ENRICHED_COLUMNS, "chunk_file")
     .write.mode("append").options(**CSV_OPTIONS).partitionBy("chunk_file").csv(folder))


def last_chunk_number(saved: DataFrame) -> int:
    """The largest chunk number among saved rows, or -1 when there are none."""
    value = saved.agg(F.max(chunk_number(F.col("chunk_file"))).alias("m")).first()["m"]
    return -1 if value is None else int(value)


def compact_chunks(spark: SparkSession, chunks: DataFrame, target: str, files: int | None = None) -> DataFrame:
    """Write all chunk rows, without ``chunk_file``, as one CSV dataset at ``target`` (apart
    from the chunks, which are left untouched); returns them read back.

    The number of files follows the data, at a size that reads well, unless ``files`` is
    given; then the final write runs in as many tasks.
    """
    rows = chunks.select(*ENRICHED_COLUMNS)
    rows = rows.repartition(files) if files else rows.hint("rebalance")
    (rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(target))
    return spark.read.options(**READ_OPTIONS).schema(ENRICHED_SCHEMA).csv(target)
