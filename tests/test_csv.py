"""CSV readers and writer on small files written here (made-up content)."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from geoenrich.operators import ordering
from geoenrich.sources import csv_io


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_folder_aligns_by_header_and_numbers_lines(spark, scratch):
    folder = os.path.join(scratch, "uploads")
    _write(folder, "a.csv", "lat,lon,captured_at\n51.5,-0.1,2026-01-01T00:00:00.123456+00:00\n,NaN,\n")
    _write(folder, "b.csv", "captured_at,lon,lat\n2026-01-02T10:00:00.000001+01:00,1.25,52.0\nNA,null,53.0\n")
    _write(folder, "notes.txt", "not a csv\n")
    _write(os.path.join(folder, "sub"), "c.csv", "lat,lon,captured_at\n1,2,\n")
    out = csv_io.read_aligned_csv(spark, folder, "lat double, lon double, captured_at timestamp",
                                  null_tokens=csv_io.NULL_TOKENS, file_column="source_file",
                                  line_column="line_no")
    rows = {(r.source_file, r.line_no): r for r in out.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3)}
    assert (rows[("b.csv", 2)].lat, rows[("b.csv", 2)].lon) == (52.0, 1.25)
    assert rows[("a.csv", 3)].lat is None and rows[("a.csv", 3)].lon != rows[("a.csv", 3)].lon
    assert rows[("b.csv", 3)].lon is None and rows[("b.csv", 3)].captured_at is None


def test_folder_errors(spark, scratch):
    with pytest.raises(FileNotFoundError):
        csv_io.read_aligned_csv(spark, os.path.join(scratch, "absent"), "lat double")
    bad_header = os.path.join(scratch, "bad_header")
    _write(bad_header, "a.csv", "lat,longitude\n1,2\n")
    with pytest.raises(ValueError):
        csv_io.read_aligned_csv(spark, bad_header, "lat double, lon double")
    bad_cell = os.path.join(scratch, "bad_cell")
    _write(bad_cell, "a.csv", "lat,lon\n1,x\n")
    with pytest.raises(Exception):
        csv_io.read_aligned_csv(spark, bad_cell, "lat double, lon double").collect()


def test_single_file_infers_types_and_null_tokens(spark, scratch):
    _write(scratch, "points.csv", "name,n,x,t\nq,1,1.5,2026-01-01T00:00:00.5+00:00\nNA,2,null,\n")
    df = csv_io.read_csv_file(spark, os.path.join(scratch, "points.csv"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "bigint", "double", "timestamp"]
    assert sorted((tuple(r)[:3] for r in df.collect()), key=lambda t: t[1]) == [("q", 1, 1.5), (None, 2, None)]
    with pytest.raises(FileNotFoundError):
        csv_io.read_csv_file(spark, os.path.join(scratch, "missing.csv"))


def test_writer_round_trip_keeps_spaces_nulls_and_microseconds(spark, scratch):
    import datetime
    ts = datetime.datetime(2026, 3, 1, 12, 0, 0, 123456)
    df = spark.createDataFrame([(1, " timeout ", None, ts), (2, None, 1.0000000000000002, None)],
                               "id bigint, d string, x double, t timestamp")
    path = os.path.join(scratch, "out")
    csv_io.write_csv(spark.createDataFrame([(9, "old", 0.0, None)], df.schema), path)
    csv_io.write_csv(df, path)
    back = sorted(tuple(r) for r in csv_io.read_csv(spark, path, "id bigint, d string, x double, t timestamp").collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_row_numbers_do_not_use_one_partition(spark):
    df = spark.range(20000).selectExpr("id % 7 AS k", "id AS v")
    numbered = ordering.ordered_row_number(df, ["k"], num_partitions=8)
    assert numbered.rdd.getNumPartitions() > 1
    sizes = numbered.rdd.glom().map(len).collect()
    assert max(sizes) < 20000 / 2


def test_headers_with_unnamed_and_many_columns(spark, scratch):
    folder = os.path.join(scratch, "wide")
    extra = ",".join(f"x{i}" for i in range(50))
    _write(folder, "index.csv", ",lat,lon\n0,51.5,-0.1\n1,52.5,-0.2\n")
    _write(folder, "wide.csv", f"{extra},lon,lat\n{',' * 50}1.5,53.0\n")
    rows = csv_io.read_aligned_csv(spark, folder, "lat double, lon double").collect()
    assert sorted((r.lat, r.lon) for r in rows) == [(51.5, -0.1), (52.5, -0.2), (53.0, 1.5)]


def test_text_survives_writing_and_reading(spark, scratch):
    texts = ["plain", "", None, "two\nlines", " spaced ", 'a "quote", and comma', "tab\t"]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    csv_io.write_csv(table, f"{scratch}/text")
    assert dict(csv_io.read_csv(spark, f"{scratch}/text", "i int, t string").collect()) == dict(enumerate(texts))


TEXTS = ["plain", 'say ""hi"", ok'.replace('""', '"'), "two\nlines", "a\r\nb\rc", ",", '"', '""', "\n\n\n", " spaced ", "back\\slash", "", None,
         '{\n"a": "x,y",\n"b": null}', "x" * 200, "\n" * 150, 'end"', "ñ漢🙂"]


@pytest.fixture
def small_splits(spark):
    """Files are read in splits of 60 bytes, so that records cross one or several of them."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_files_of_other_tools_read_exactly(spark, scratch, small_splits, ending):
    """Commas, quotes and line breaks inside texts survive wherever a file is split."""
    expected = {}
    for k in range(4):
        folder = os.path.join(scratch, "others")
        os.makedirs(folder, exist_ok=True)
        columns = ["note", "i", "lat"] if k % 2 else ["lat", "note", "i"]
        rows = [{"i": 100 * k + i, "note": text, "lat": i / 7} for i, text in enumerate(TEXTS[k:] + TEXTS[:k])]
        with open(os.path.join(folder, f"f{k}.csv"), "w", newline="") as file:
            writer = csv.DictWriter(file, columns, lineterminator=ending, quoting=csv.QUOTE_NONNUMERIC if k > 1 else csv.QUOTE_MINIMAL)
            writer.writeheader()
            writer.writerows(rows)
        expected |= {r["i"]: (r["note"] or None, r["lat"]) for r in rows}
    read = csv_io.read_aligned_csv(spark, folder, "i int, note string, lat double")
    assert read.rdd.getNumPartitions() > 10
    assert {r["i"]: (r["note"], r["lat"]) for r in read.collect()} == expected
    one = csv_io.read_csv_file(spark, os.path.join(folder, "f3.csv"))
    assert [f.dataType.simpleString() for f in one.schema.fields] == ["string", "bigint", "double"]
    assert {r["i"]: (r["note"], r["lat"]) for r in one.collect()} == {i: row for i, row in expected.items() if i >= 300}


def test_other_tools_read_what_is_written(spark, scratch):
    table = spark.createDataFrame([(i, text, 1.5) for i, text in enumerate(TEXTS)], "i int, t string, x double")
    csv_io.write_csv(table, f"{scratch}/text", files=1)
    part = next(name for name in os.listdir(f"{scratch}/text") if name.startswith("part-"))
    with open(f"{scratch}/text/{part}", newline="") as file:
        assert [row[1:] for row in csv.reader(file)] == [["t", "x"], *([text or "", "1.5"] for text in TEXTS)]
    assert dict(csv_io.read_csv(spark, f"{scratch}/text", "i int, t string, x double").select("i", "t").collect()) == dict(enumerate(TEXTS))


def test_unclosed_quote_stops_the_job(spark, scratch):
    _write(scratch, "cut.csv", 'note,lat\n"never closed,1\nx,2\n')
    with pytest.raises(ValueError, match="cut.csv"):
        csv_io.read_aligned_csv(spark, scratch, "lat double")


def test_cells_are_parsed_once(spark):
    """Steps that mention cells several times don't parse the text again: it is parsed for a column of its own."""
    rows = csv_io._cells(spark.createDataFrame([('1,"a, b",3',)], "value string"), 3)
    used = rows.select(*[F.concat(F.get("_values", F.lit(i)), F.get("_values", F.lit(1))).alias(f"c{i}") for i in range(3)])
    assert tuple(used.first()) == ("1a, b", "a, ba, b", "3a, b")
    assert "Generate explode" in used._jdf.queryExecution().optimizedPlan().toString()


def test_type_inference_tries_only_what_looks_like_a_number(spark):
    """The shortcut for text agrees with the casts on every spelling of a number, and on what is none."""
    bodies = ["1", "007", "5.0", ".5", "5.", ".", "1e5", "1E-5", "1e", "1d", "2.5F", "0x1p3", "0x1.8P-1d", "0x10", "NaN", "nan", "inf", "Infinity",
              "INFINITY", "infinit", "9223372036854775807", "9223372036854775808", "1,5", "1 2", "2024-01-02", "2024-01-02T03:04:05Z", "file.csv", "", "\u0661"]
    texts = [before + sign + body + after for body in bodies for sign in ("", "+", "-") for before, after in (("", ""), (" ", "\t"), ("\n", "\r\n"), ("\x7f", "\x00"), ("\u00a0", ""))]
    values = spark.createDataFrame([(text,) for text in texts] + [(None,)], "v string")
    for kind in ("bigint", "double", "timestamp"):
        wrong = values.where(csv_io._misfit("v", kind) != (F.col("v").isNotNull() & F.col("v").try_cast(kind).isNull()))
        assert wrong.collect() == []
    assert "RLIKE" in values.select(csv_io._misfit("v", "double"))._jdf.queryExecution().optimizedPlan().toString()
