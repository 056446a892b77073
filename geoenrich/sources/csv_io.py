"""CSV readers and writers.

Files are read as other tools write them: text in double quotes may hold commas, doubled
quotes and line breaks.  Spark's own reader splits a file into several tasks only if no cell
holds a line break, and it aligns columns by position, which would silently swap columns
that files list in different orders.  So files are read as text lines, in as many splits as
their size asks for:

1. A first pass counts the lines and the quotes of every split.  The quotes of all earlier
   splits of a file tell whether a split starts inside a quoted text.
2. The second pass puts lines together to records; a quote inside a text must be doubled.  Only a record that crosses from one split
   into the next leaves pieces, which are few and are joined afterwards.

Every cell is then placed under the column that its own file's header names.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from geoenrich.session import checkpoint_root

#: Write and read timestamps with microseconds and a zone offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

#: Options that keep text exactly as written, double the quotes in it, and keep microseconds.
EXACT_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "timestampFormat": TIMESTAMP_FORMAT}

#: Reading back what was written: only an unquoted empty cell is null, a quoted one is an
#: empty string, and a quoted text may hold line breaks.
READ_OPTIONS = {**EXACT_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}

#: Cells that mean "missing" in uploaded files.
NULL_TOKENS = ("", "NA", "null")


def read_csv_file(spark: SparkSession, path: str, null_tokens: Iterable[str] = NULL_TOKENS,
                  **options: str) -> DataFrame:
    """Read one CSV file with a header, inferring each column's type.

    Cells equal to a null token read as null.  Types are inferred in one distributed
    aggregate over the text values: a column is ``bigint`` if every value casts to one,
    else ``double``, else ``timestamp``, else ``string``.  Extra ``options`` of Spark's CSV
    reader, such as ``sep``, apply to the cells.  A missing path raises FileNotFoundError naming it.
    """
    quote = options.get("quote", '"')
    splits = _scan_splits(spark, path, quote)
    first = splits.where("block_start = 0").select("first_line").first()
    if first is None:
        return spark.createDataFrame([], "")
    header = next(csv.reader([first[0].rstrip("\r")], delimiter=options.get("sep", ","), quotechar=quote))
    names = [name or f"_c{i}" for i, name in enumerate(header)]
    rows = _cells(_records(spark, path, splits, quote).where("line_no > 1 AND value != ''"), len(names), options)
    tokens = list(null_tokens)
    cell = lambda i: F.get("_values", F.lit(i))
    return cast_inferred(rows.select(*[F.when(~cell(i).isin(tokens), cell(i)).alias(name) for i, name in enumerate(names)]))


_CANDIDATE_TYPES = ["bigint", "double", "timestamp"]

#: Every text that casts to a number looks like this; some others do too.  Trying the rest would cost an
#: exception for every value of a text column.
_NUMBER_LOOKS = {
    "bigint": r"^[\x00-\x20\x7F]*[+-]?[0-9]+[\x00-\x20\x7F]*$",
    "double": r"^[\x00-\x20\x7F]*[+-]?([0-9.]+([eE][+-]?[0-9]+)?|0[xX][0-9a-fA-F.]+[pP][+-]?[0-9]+|(?i:nan|inf|infinity))[fFdD]?[\x00-\x20\x7F]*$",
}


def _misfit(column: str, kind: str) -> Column:
    """True where a text is not a value of the type."""
    failed = F.col(column).try_cast(kind).isNull()
    if kind in _NUMBER_LOOKS:
        failed = F.when(F.col(column).rlike(_NUMBER_LOOKS[kind]), failed).otherwise(True)
    return F.col(column).isNotNull() & failed


def cast_inferred(strings: DataFrame) -> DataFrame:
    """Cast string columns to the narrowest of bigint, double, timestamp that fits all values."""
    checks = [F.count(F.when(_misfit(c, t), F.lit(1))).alias(f"{c}\u0001{t}")
              for c in strings.columns for t in _CANDIDATE_TYPES]
    misfits = strings.agg(*checks).first().asDict() if checks else {}
    chosen = {}
    for c in strings.columns:
        chosen[c] = next((t for t in _CANDIDATE_TYPES if misfits[f"{c}\u0001{t}"] == 0), "string")
    return strings.select(*[F.col(c).cast(chosen[c]).alias(c) if chosen[c] != "string" else F.col(c)
                            for c in strings.columns])


_SPLITS = "file_path string, file_name string, block_start long, first_line string, n_lines long, n_quotes long"
_PIECES = "file_path string, file_name string, line_no long, value string, begins boolean, ends boolean"


def _lines(spark: SparkSession, paths: str) -> DataFrame:
    """Text lines with their file and where the split starts in it, in file order within a split.
    Only line feeds end a line, so that carriage returns inside a text are kept."""
    try:
        text = spark.read.option("lineSep", "\n").text(paths)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no such CSV files: {paths}") from exc
    return text.select(
        "value", *[F.col(f"_metadata.file_{part}").alias(name) for part, name in
                   (("path", "file_path"), ("name", "file_name"), ("block_start", "block_start"))])


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch where another split begins."""
    start = batch.column("block_start").to_numpy()
    other = start[1:] != start[:-1]
    path = batch.column("file_path")
    other |= pc.not_equal(path[1:], path[:-1]).to_numpy(zero_copy_only=False)
    cuts = [0, *(np.flatnonzero(other) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _scan_splits(spark: SparkSession, paths: str, quote: str = '"') -> DataFrame:
    """One row per split: its first line and how many lines and quotes it has."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file_path", "file_name", "block_start", "first_line", "n_lines", "n_quotes"]
        row: list = []
        for batch in batches:
            for run in _runs(batch):
                key = [run.column(c)[0].as_py() for c in names[:3]]
                if row[:3] != key:
                    if row:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)
                    row = [*key, run.column("value")[0].as_py(), 0, 0]
                row[4] += run.num_rows
                row[5] += pc.sum(pc.count_substring(run.column("value"), quote)).as_py()
        if row:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)

    schema = pa.schema([(c, pa.string() if kind == "string" else pa.int64()) for c, kind in (f.split() for f in _SPLITS.split(", "))])
    checkpoint_root(spark)
    splits = _lines(spark, paths).mapInArrow(scan, _SPLITS).checkpoint()
    unclosed = splits.groupBy("file_path").agg(F.sum("n_quotes").alias("n")).where("n % 2 = 1").limit(5).collect()
    if unclosed:
        raise ValueError("CSV files that end inside a quoted text: " + ", ".join(r["file_path"] for r in unclosed))
    return splits


def _join_lines(quote: str):
    """Put lines together to records; ``_odd`` and ``_before`` tell a split's state and first line.

    Rows that miss their begin or end are pieces of records that cross splits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file_path", "file_name", "line_no", "value", "begins", "ends"]
        key, line, open_lines, first, begins = None, 0, [], 0, True       # the record that is still open

        def piece(ends: bool) -> pa.RecordBatch:
            return pa.record_batch([[key[0]], [key[1]], [first], ["\n".join(open_lines)], [begins], [ends]], names=names)

        for batch in batches:
            for part in _runs(batch):
                here = [part.column(c)[0].as_py() for c in ("file_path", "file_name", "block_start")]
                if here != key:
                    if open_lines:
                        yield piece(ends=False)
                    key, line, open_lines = here, part.column("_before")[0].as_py() + 1, []
                    inside = bool(part.column("_odd")[0].as_py())
                    first, begins = line, not inside
                quotes = pc.count_substring(part.column("value"), quote).to_numpy()
                # A line ends a record if the quotes up to there are even.
                ends = np.flatnonzero((np.cumsum(quotes) + inside) % 2 == 0)
                starts = np.concatenate([[0], ends + 1])
                inside = bool((quotes.sum() + inside) % 2)
                values, at = part.column("value"), 0
                if len(ends) and (open_lines or not begins):               # the open record ends here
                    open_lines += values[:ends[0] + 1].to_pylist()
                    yield piece(ends=True)
                    open_lines, begins, at = [], True, 1
                if len(ends) > at:
                    a, b = starts[at:-1], ends[at:]
                    texts = values.take(pa.array(a)) if (a == b).all() else pa.array(
                        ["\n".join(values[i:j + 1].to_pylist()) for i, j in zip(a.tolist(), b.tolist())], pa.string())
                    whole = pa.array(np.ones(len(a), bool))
                    yield pa.record_batch([part.column("file_path")[:len(a)], part.column("file_name")[:len(a)], pa.array(a + line), texts, whole, whole],
                                          names=names)
                if starts[-1] < part.num_rows:
                    if not open_lines:
                        first = line + int(starts[-1]) if begins else first
                    open_lines += values[starts[-1]:].to_pylist()
                line += part.num_rows
        if open_lines:
            yield piece(ends=False)
    return run


def _records(spark: SparkSession, paths: str, splits: DataFrame, quote: str = '"') -> DataFrame:
    """``file_path, file_name, line_no, value``: every record with the number of its first line."""
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    states = splits.select("file_path", "block_start", F.sum("n_lines").over(earlier).alias("_before"),
                           (F.sum("n_quotes").over(earlier) % 2).alias("_odd")).where("block_start > 0").checkpoint()
    # Only splits after a file's first one are looked up: one row for every so many megabytes of input.
    lines = _lines(spark, paths).join(F.broadcast(states), ["file_path", "block_start"], "left")
    unknown = F.raise_error(F.concat(F.lit("the files were split differently in two passes, run the job again: "), "file_path"))
    lines = lines.withColumns({c: F.when(F.col("block_start") == 0, 0).when(F.col(c).isNull(), unknown.cast("long")).otherwise(F.col(c))
                               for c in ("_before", "_odd")})
    pieces = lines.mapInArrow(_join_lines(quote), _PIECES)
    records = pieces.where("begins AND ends")
    if not states.where("_odd = 1").isEmpty():
        begun = Window.partitionBy("file_path").orderBy("line_no")
        crossing = pieces.where("NOT (begins AND ends)").withColumn("_record", F.sum(F.col("begins").cast("int")).over(begun))
        texts = F.array_sort(F.collect_list(F.struct("line_no", "value")))
        records = records.select("file_path", "file_name", "line_no", "value").union(
            crossing.groupBy("file_path", "file_name", "_record").agg(F.min("line_no").alias("line_no"), texts.alias("_texts")).select(
                "file_path", "file_name", "line_no", F.array_join("_texts.value", "\n")))
    return records.select("file_path", "file_name", "line_no", F.rtrim("value", F.lit("\r")).alias("value"))


def _cells(rows: DataFrame, width: int, options: dict[str, str] | None = None) -> DataFrame:
    """Add ``_values``, the cells of each row's ``value``."""
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv("value", schema, {**READ_OPTIONS, **(options or {}), "header": "false"})
    # Exploding this array of one row makes the cells a column of their own.  As a mere expression the text
    # would be parsed again wherever a later step mentions a cell.
    cells = F.transform(F.array(parsed), lambda row: F.array(*[row[f"c{i}"] for i in range(width)]))
    return rows.select("*", F.explode(cells).alias("_values"))


def read_aligned_csv(spark: SparkSession, folder: str, schema: str | T.StructType,
                     null_tokens: Iterable[str] = ("",), pattern: str = "*.csv",
                     file_column: str | None = None, line_column: str | None = None) -> DataFrame:
    """Read the CSV files directly inside ``folder`` as one table with a declared schema.

    Columns are matched by each file's own header, never by position.  Cells equal to a
    null token become null; a value that does not fit its declared type fails the job,
    as does a file whose header lacks a declared column.  Subfolders and files not
    matching ``pattern`` are ignored.  Optionally adds the file name and line number.
    """
    struct = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = [f.name for f in struct.fields]
    splits = _scan_splits(spark, f"{folder.rstrip('/')}/{pattern}")
    files = splits.where("block_start = 0").select("file_path", F.rtrim("first_line", F.lit("\r")).alias("value"))
    # Commas inside quotes only make this an upper bound on the cells of a header.
    width = files.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    headers = _cells(files, width).select(
        "file_path", F.transform("_values", lambda cell: F.coalesce(cell, F.lit(""))).alias("_header")).select(
        "*", *[F.array_position("_header", F.lit(n)).cast("int").alias(f"_at{i}") for i, n in enumerate(names)]).checkpoint()
    lacking = headers.filter(F.exists(F.array(*[F.lit(n) for n in names]),
                                      lambda n: ~F.array_contains(F.col("_header"), n)))
    bad = lacking.select("file_path").limit(5).collect()
    if bad:
        raise ValueError("CSV files whose header lacks a declared column: "
                         + ", ".join(r["file_path"] for r in bad))
    records = _records(spark, f"{folder.rstrip('/')}/{pattern}", splits).where("line_no > 1 AND value != ''")
    data = _cells(records, width).join(headers.drop("_header"), on="file_path")
    tokens = list(null_tokens)
    out = []
    for i, field in enumerate(struct.fields):
        raw = F.element_at("_values", F.col(f"_at{i}"))
        raw = F.when(raw.isin(tokens), F.lit(None)).otherwise(raw)
        type_name = field.dataType.simpleString()
        if type_name == "string":
            out.append(raw.alias(field.name))
        else:
            casted = raw.try_cast(type_name)
            failure = F.raise_error(F.concat(F.lit(f"value not a {type_name} in column {field.name}: "),
                                             raw, F.lit(" in "), F.col("file_name")))
            out.append(F.when(raw.isNotNull() & casted.isNull(), failure).otherwise(casted)
                       .cast(type_name).alias(field.name))
    extra = []
    if file_column:
        extra.append(F.col("file_name").alias(file_column))
    if line_column:
        extra.append(F.col("line_no").cast("bigint").alias(line_column))
    return data.select(*extra, *out)


def write_csv(df: DataFrame, path: str, files: int | None = None, **options: str) -> None:
    """Write with a header and no index column, replacing earlier output at ``path``.

    Text keeps its spaces and line breaks, and timestamps keep microseconds.  ``files`` caps the number of
    part files (for small reports); by default the write stays fully parallel.
    """
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").options(**{**EXACT_OPTIONS, **options}).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    """Read CSV written by ``write_csv`` back with a declared schema."""
    return spark.read.options(**{**READ_OPTIONS, **options}).schema(schema).csv(path)
