"""Which licence covers each file: its own notice, or that of the nearest directory above.

Passages that speak of a licence are compared with template notices as sparse TF-IDF
vectors, by cosine: lines, sentences and paragraphs with notices and standard headers, licence
texts inside a file and whole licence files with the full texts.  An SPDX line names its licence
itself.  A file's best passage names its licence; a licence file (LICENSE,
COPYING, ...) also counts as a whole, and covers every file at and below its directory that
has no notice of its own and no nearer licence file.

Everything is built-in SQL functions and joins.  What is sent to all tasks is the template
table, whose size does not depend on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.checkpoints import settle
from geoenrich.llm.source_licences import nearest_above, split_path
from geoenrich.session import checkpoint_root

#: Notices by SPDX name, as files state them.
NOTICES = [
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "Licensed under CC0 1.0. Dedicated to the public domain."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("AGPL-3.0", "GNU Affero General Public License, version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
                   "with the License."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation; either version 2 of the License, or any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation; either version 2.1 of the License, or any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation, either version 3 of the License, or any later version."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License, see the LICENSE file for details."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
#: What files call these licences in a sentence of their own, and such sentences.
NAMES = [
    ("AGPL-3.0", "the GNU AGPL v3"), ("AGPL-3.0", "the AGPLv3"), ("Apache-2.0", "the Apache License 2.0"), ("Apache-2.0", "the Apache 2.0 license"),
    ("BSD-2-Clause", "the BSD 2-Clause license"), ("BSD-3-Clause", "the BSD 3-Clause license"),
    ("GPL-2.0", "the GNU GPL v2"), ("GPL-2.0", "the GPLv2"), ("GPL-2.0", "the GNU General Public License v2"),
    ("GPL-3.0", "the GNU GPL v3"), ("GPL-3.0", "the GPLv3"), ("GPL-3.0", "the GNU General Public License v3"),
    ("LGPL-2.1", "the GNU LGPL v2.1"), ("LGPL-2.1", "the LGPLv2.1"), ("LGPL-3.0", "the GNU LGPL v3"), ("LGPL-3.0", "the LGPLv3"),
    ("MIT", "the MIT license"), ("MPL-2.0", "the Mozilla Public License 2.0"), ("MPL-2.0", "the MPL 2.0"),
]
SENTENCES = ("Licensed under {}.", "Distributed under {}.", "This code is released under the terms of {}.", "This project is distributed under {}.")
#: Full licence texts, without copyright lines, in files called by SPDX name.
TEXTS = Path(__file__).with_name("licence_texts")
#: Words that tell licences apart: a notice with one of them fits only passages that have it too.
NAMING = ("mit", "apache", "affero", "lesser", "mozilla", "bsd", "creative", "noncommercial", "sharealike", "cc", "nc", "sa", "cc0",
          "gnu", "gpl", "lgpl", "agpl", "mpl", "gplv2", "gplv3", "lgplv2", "lgplv3", "agplv3", "v2", "v3", "1", "2", "3", "4")
#: Names of licence files, in any case and with any ending.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([.\-_].*)?$"
#: A passage without any of these states no licence.
CUE = r"(?i)licen[cs]e|public domain|redistribution|permission is|\b(?:[al]?gpl|mpl)"
#: Passages end with a line or a sentence.
PASSAGE_END = r"[\r\n]+|(?<=[.!?])\s+"
#: Paragraphs end with a line without letters and digits, which comments have too.
PARAGRAPH_END = r"\r?\n[^\p{L}\p{N}\r\n]*\r?\n"
#: The short licence texts, wherever they stand in a file.
SHORT_TEXT = r"(?is)redistribution and use in.*?such\W+damage|permission is hereby granted.*?dealings\W+in\W+the\W+software"
#: An expression of licence names, which end with a letter, a digit or a plus.
_NAME = r"\(*[A-Za-z0-9](?:[\w.+-]*[A-Za-z0-9+])?\)*"
SPDX_LINE = rf"(?i)SPDX-License-Identifier:[ \t]*({_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*)"
LEAST_COSINE = 0.7
#: Terms in a smaller share of the files weigh no more than at this share, so that names and
#: other rare words count alike in small and large corpora.
LEAST_SHARE = 1e-3


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda term: term != "")


def _term_weights(files: DataFrame, total: int) -> DataFrame:
    """``term, idf`` of every term, from the share of all files that have it."""
    counted = files.select(F.explode(F.array_distinct(_terms(F.coalesce("text", F.lit(""))))).alias("term")).groupBy("term").count()
    return counted.select("term", _rarity(F.col("count") / F.lit(max(total, 1))).alias("idf"))


def _rarity(share: Column) -> Column:
    return 1 - F.log(F.greatest(share, F.lit(LEAST_SHARE)))


def _vectors(passages: DataFrame, key: Sequence[str], idf: DataFrame) -> DataFrame:
    """``key, term, weight`` with unit length; a term that no file has is as rare as can be."""
    counted = passages.select(*key, F.explode(_terms(F.col("passage"))).alias("term")).groupBy(*key, "term").count()
    weighted = counted.join(idf, "term", "left").select(
        *key, "term", (F.col("count") * F.coalesce("idf", _rarity(F.lit(0.0)))).alias("weight"))
    lengths = weighted.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_length"))
    return weighted.join(lengths, list(key)).select(*key, "term", (F.col("weight") / F.col("_length")).alias("weight"))


def usual_notices() -> list[tuple[str, str]]:
    """SPDX name and text of all notices: those listed, and every name in every usual sentence."""
    return NOTICES + [(licence, sentence.format(name)) for licence, name in NAMES for sentence in SENTENCES]


def _spdx_expression(stated: Column, known: Sequence[str]) -> Column:
    """The expression without brackets around all of it and without ``-only``, ``-or-later`` or ``+``;
    known names in their usual case."""
    plain = F.regexp_replace(F.regexp_replace(stated, r"(?i)(?:-only|-or-later|\+)(?![\w.+-])", ""), r"\A\(([^()]*)\)\z", "$1")
    for name in known:
        plain = F.regexp_replace(plain, rf"(?i)(?<![\w.+-]){re.escape(name)}(?![\w.+-])", name)
    return plain


def full_texts() -> list[tuple[str, str]]:
    """SPDX name and full text of the licences whose texts come with the library."""
    return [(path.stem, path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]


def _own_licences(files: DataFrame, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """``path, licence, similarity`` of the files whose best passage is near enough to a notice."""
    spark = files.sparkSession
    naming = lambda text: sorted(set(re.findall(r"[^\W_]+", text.lower())) & set(NAMING))
    templates = spark.createDataFrame(
        [(i, name, text, naming(text) if i < len(notices) else []) for i, (name, text) in enumerate([*notices, *full_texts()])],
        "template int, licence string, passage string, naming array<string>")
    total = files.count()
    text = F.coalesce("text", F.lit(""))
    paragraphs = F.split(text, PARAGRAPH_END)
    sentences = F.flatten(F.transform(paragraphs, lambda paragraph: F.split(paragraph, r"(?<=[.!?])\s+")))
    stated = F.filter(F.array_distinct(F.concat(F.split(text, PASSAGE_END), sentences, paragraphs,
                                                F.regexp_extract_all(text, F.lit(SHORT_TEXT), F.lit(0)))),
                      lambda passage: passage.rlike(CUE))
    whole = F.when(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE), F.array(text)).otherwise(
        F.array().cast("array<string>"))
    # The same notice stands in very many files and is compared once.
    passages = files.where(text.rlike(CUE)).select("path", F.explode(F.concat(stated, whole)).alias("passage")).select(
        "path", "passage", F.sha2("passage", 256).alias("_digest")).checkpoint()
    distinct = passages.groupBy("_digest").agg(F.first("passage").alias("passage"))
    used = distinct.select("passage").union(templates.select("passage")).select(F.explode(_terms(F.col("passage"))).alias("term")).distinct()
    idf = _term_weights(files, total).join(used, "term", "left_semi").checkpoint()
    near = _vectors(distinct, ["_digest"], idf).withColumnRenamed("weight", "_weight").join(
        F.broadcast(_vectors(templates, ["template", "licence", "naming"], idf)), "term").groupBy("_digest", "template", "licence", "naming").agg(
        F.sum(F.col("weight") * F.col("_weight")).alias("similarity"),
        F.count_if(F.array_contains("naming", F.col("term"))).alias("_named")).where("_named = size(naming)")
    # Rounded, so that sums in another order give the same licence.
    best = near.groupBy("_digest").agg(F.min(F.struct(-F.round("similarity", 6), "licence")).alias("_best")).select(
        "_digest", F.col("_best.licence").alias("licence"), (-F.col("_best.col1")).alias("similarity"))
    names = F.regexp_extract_all(text, F.lit(SPDX_LINE), F.lit(1))
    identified = files.where(text.rlike(SPDX_LINE)).select("path", F.explode(names).alias("licence")).select(
        "path", _spdx_expression(F.col("licence"), sorted({name for name, _ in notices})).alias("licence"), F.lit(1.0).alias("similarity"))
    return passages.join(best.where(F.col("similarity") >= LEAST_COSINE), "_digest").select(
        "path", "licence", "similarity").union(identified).groupBy("path").agg(
        F.min(F.struct(-F.col("similarity"), "licence")).alias("_best")).select(
        "path", F.col("_best.licence").alias("licence"), (-F.col("_best.col1")).alias("similarity"))


def scan_licences(files: DataFrame, notices: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Every row of ``files`` without its text, with ``licence, similarity, basis, stated_in``.

    ``files`` has ``path`` with ``/`` between directories, ``text`` and any other columns.
    ``basis`` is ``notice`` or ``directory``, and ``stated_in`` the path that states the
    licence; all four are null where none is found.  Null texts count as empty, and rows
    without a path get nothing.  Rows that share a path share its best notice.  Input columns called
    like one of the four are replaced.  ``notices`` are ``usual_notices()`` unless given.
    """
    files = files.drop("licence", "similarity", "basis", "stated_in")
    notices = usual_notices() if notices is None else notices
    checkpoint_root(files.sparkSession)
    own = _own_licences(files.select("path", "text").where("path IS NOT NULL"), notices).checkpoint()
    directory, name = split_path(F.col("path"))
    placed = files.drop("text").withColumn("_directory", directory)

    covers = own.where(name.rlike(LICENCE_FILE)).groupBy(directory.alias("above")).agg(
        F.min(F.struct(-F.col("similarity"), "path", "licence")).alias("_cover"))
    # Written first, so that the join below can split a directory with very many files.
    nearest = settle(nearest_above(placed.where("path IS NOT NULL").select(F.col("_directory").alias("directory")).distinct(), covers)).select(
        F.col("directory").alias("_directory"), "_cover")

    own = own.select(F.col("path").alias("_path"), F.col("licence").alias("_licence"), F.col("similarity").alias("_similarity"))
    found = placed.join(own, placed["path"] == own["_path"], "left").join(nearest, "_directory", "left")
    states = F.col("_licence").isNotNull()
    return found.select(
        *[placed[c] for c in files.columns if c != "text"],
        F.coalesce("_licence", "_cover.licence").alias("licence"),
        F.coalesce("_similarity", -F.col("_cover.col1")).alias("similarity"),
        F.when(states, "notice").when(F.col("_cover").isNotNull(), "directory").alias("basis"),
        F.when(states, F.col("path")).otherwise(F.col("_cover.path")).alias("stated_in"))
