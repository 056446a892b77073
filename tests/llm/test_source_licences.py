"""Licences of source files by tags and by the licence files above them."""

from __future__ import annotations

import os

import pytest

from geoenrich.llm import queries, source_licences
from tests.conftest import data_root
from tests.oracle import assert_same

#: Made-up licences of ten and eleven words.
KNOWN = [("Long-1", "a b c d e f g h i j k"), ("Same-1", "A-B-C-D-E-F-G-H-I-J"), ("Same-0", "j i h g f e d c b a")]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, folder):
    data = os.path.join(data_root(), folder)
    result = queries.licences_of_source_files(spark, data)
    result = result.withColumn("licences", result["licences"].cast("string"))
    assert_same(result, f"SELECT * REPLACE ('[' || array_to_string(licences, ', ') || ']' AS licences) "
                        f"FROM ({source_licences.LICENCES_BY_PATH_SQL})", data)


def test_by_hand(spark):
    """Made-up files; extra columns may have the names of the result."""
    files = [
        ("LICENSE", "nothing known"), ("r/licence.TXT", "a b c d e f g h i j"), ("r/Copying-more", "A b\nc d e f g h i j k"),
        ("r/s/LICENSE.md", None), ("r/t/license.rst", "a b c d e f g h i j"), ("r/t/license-1.0", ""), ("top.c", None), ("r/x.c", ""),
        ("r/s/x.c", "no tag"), ("r/s/u/v/x.c", "# spdx-license-identifier:  mit OR Zlib \r\n<!--SPDX-License-Identifier: MIT-->\n"),
        ("r/t/x.c", "/* SPDX-License-Identifier: */"), ("rs/x.c", " * SPDX-License-Identifier: (A-1 AND B-2) */ \nSPDX-License-Identifier: (A-1 AND B-2)"),
        (None, "SPDX-License-Identifier: MIT")]
    table = spark.createDataFrame([(*file, "x", "y") for file in files], "path string, text string, licences string, directory string")
    known = spark.createDataFrame(KNOWN, "licence_id string, text string")
    both = ["Long-1", "Same-0"]
    found = {row["path"]: tuple(row)[1:] for row in source_licences.licences_by_path(table, known).collect()}
    assert found == {
        "r/t/license.rst": (both, "inherited", "r"), "r/t/license-1.0": (both, "inherited", "r"), "top.c": ([], "inherited", ""),
        "r/x.c": (both, "inherited", "r"), "r/s/x.c": ([], "inherited", "r/s"), "r/s/u/v/x.c": (["MIT", "mit OR Zlib"], "own", None),
        "r/t/x.c": (both, "inherited", "r"), "rs/x.c": (["(A-1 AND B-2)"], "own", None)}
    without = source_licences.licences_by_path(table.where("path LIKE '%.c'"), known).where("basis = 'none'")
    assert {row["path"]: (row["licences"], row["licence_dir"]) for row in without.collect()} == {
        path: ([], None) for path in ("top.c", "r/x.c", "r/s/x.c", "r/t/x.c")}
    assert source_licences.licences_by_path(table.limit(0), known).collect() == []
