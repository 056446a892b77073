"""Licences of the files of source repositories: their tags, or the licence files above them.

A file that states its licences in tag lines has these.  Any other file has what the licence
files of the nearest directory above it say, and these are recognised by the words that they
share with known licence texts.

Everything is built-in SQL functions and joins.  Equal sets of words are compared once, however
many repositories have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.checkpoints import settle

#: Names of licence files.
LICENCE_FILE = r"(?i)\A(?:licen[cs]e|copying)(?:\.txt|\.md|-[^.]+)?\z"
#: A tag and the rest of its line.
TAG = r"(?i)SPDX-License-Identifier:([^\r\n]*)"
#: White space within a line, and the end of the comment that a tag stands in.
BLANKS = " \t\x0b\f"
COMMENT_END = r"(?:\*/|-->)\z"
#: Words in both texts over words in either, from which a file counts as a known licence, in percent.
LEAST_SHARED_PERCENT = 80


def _words(text: Column) -> Column:
    """The distinct words of a text in binary order."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{Nd}]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda word: word != "")))


def split_path(path: Column) -> tuple[Column, Column]:
    """Directory and name of a path; files at the top have the directory ``''``."""
    parts = F.split(path, "/")
    return F.array_join(F.slice(parts, F.lit(1), F.size(parts) - 1), "/"), F.element_at(parts, -1)


def nearest_above(directories: DataFrame, covered: DataFrame) -> DataFrame:
    """``directory, above, ...``: the nearest row of ``covered`` at or above each directory.

    ``directories`` has distinct values of ``directory``, and ``covered`` one row per ``above`` with any other columns.
    Directories without such a row are left out.
    """
    levels = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(levels)), lambda depth: F.struct(
        depth.alias("depth"), F.array_join(F.slice(levels, F.lit(1), depth), "/").alias("above")))
    found = directories.select("directory", F.explode(above).alias("_level")).select("directory", "_level.*").join(covered, "above")
    return found.groupBy("directory").agg(F.max_by(F.struct(*covered.columns), "depth").alias("_nearest")).select("directory", "_nearest.*")


def recognise(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``digest, licence_id`` of the most similar known licence of each set of words, if similar enough.

    ``texts`` has ``digest, words`` with distinct digests, and ``known`` has ``licence_id, text``.
    Of equally similar licences the smallest identifier counts.
    """
    templates = known.select("licence_id", _words(F.col("text")).alias("_known"))
    shared = texts.select("digest", F.size("words").alias("_size"), F.explode("words").alias("word")).join(
        templates.select("licence_id", F.size("_known").alias("_known_size"), F.explode("_known").alias("word")), "word").groupBy(
        "digest", "licence_id", "_size", "_known_size").agg(F.count(F.lit(1)).alias("_both"))
    either = F.col("_size") + F.col("_known_size") - F.col("_both")
    return shared.where(100 * F.col("_both") >= LEAST_SHARED_PERCENT * either).groupBy("digest").agg(
        F.min(F.struct(-F.col("_both") / either, "licence_id")).alias("_best")).select("digest", "_best.licence_id")


def licences_by_path(files: DataFrame, known: DataFrame) -> DataFrame:
    """One row per file that isn't a licence file itself: ``path, licences, basis, licence_dir``.

    ``files`` has ``path`` with ``/`` between directories and ``text``; ``known`` has the texts of
    known licences as ``licence_id, text``.  Other columns are ignored.  ``basis`` is

    * ``own`` for a file with tags: ``licences`` has their values as written;
    * ``inherited`` for a file at or below a directory with licence files: ``licence_dir`` is the
      nearest one, and ``licences`` has what its licence files are recognised as, maybe nothing;
    * ``none`` for any other file.

    ``licences`` is sorted and has no repeats.  A null text counts as empty, rows without a path are
    left out, rows that share a path are each judged by their own text, and an empty table
    gives an empty result.
    """
    directory, name = split_path(F.col("path"))
    placed = files.where("path IS NOT NULL").select("path", "text", directory.alias("directory"), name.rlike(LICENCE_FILE).alias("_states"))

    stating = placed.where("_states").select("directory", _words(F.col("text")).alias("words")).withColumn(
        "digest", F.sha2(F.array_join("words", " "), 256))
    recognised = recognise(stating.groupBy("digest").agg(F.first("words").alias("words")), known)
    covered = stating.select("directory", "digest").join(recognised, "digest", "left").groupBy(F.col("directory").alias("above")).agg(
        F.array_sort(F.collect_set("licence_id")).alias("_inherited"))
    # Written first, so that the join below can split a directory with very many files.
    nearest = settle(nearest_above(placed.where("NOT _states").select("directory").distinct(), covered))

    values = F.transform(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TAG), F.lit(1)),
                         lambda value: F.btrim(F.regexp_replace(F.btrim(value, F.lit(BLANKS)), COMMENT_END, ""), F.lit(BLANKS)))
    own = placed.where("NOT _states").select(
        "path", "directory", F.array_sort(F.array_distinct(F.filter(values, lambda value: value != ""))).alias("_own"))
    tagged, inherits = F.size("_own") > 0, F.col("above").isNotNull()
    return own.join(nearest, "directory", "left").select(
        "path",
        F.when(tagged, F.col("_own")).otherwise(F.coalesce("_inherited", F.array().cast("array<string>"))).alias("licences"),
        F.when(tagged, "own").when(inherits, "inherited").otherwise("none").alias("basis"),
        F.when(~tagged, F.col("above")).alias("licence_dir"))


#: The same in DuckDB, over the tables ``source_files`` and ``licence_texts``.
LICENCES_BY_PATH_SQL = r"""
WITH files AS (
  SELECT path, coalesce(text, '') AS text, regexp_replace(path, '/?[^/]*$', '') AS dir,
         regexp_full_match(regexp_extract(path, '[^/]*$'), '(?i)(licen[cs]e|copying)(\.txt|\.md|-[^.]+)?') AS states
  FROM source_files WHERE path IS NOT NULL),
known AS (
  SELECT licence_id, list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS words FROM licence_texts),
stating AS (
  SELECT path, dir, list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS words FROM files WHERE states),
compared AS (
  SELECT path, dir, licence_id, len(list_intersect(s.words, k.words)) AS both_have, len(s.words) + len(k.words) AS total
  FROM stating s, known k),
recognised AS (
  SELECT path, dir, licence_id FROM compared WHERE both_have >= 0.8 * (total - both_have)
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY both_have / (total - both_have) DESC, licence_id) = 1),
covered AS (
  SELECT s.dir, list_sort(list_distinct(list(r.licence_id) FILTER (r.licence_id IS NOT NULL))) AS licences
  FROM stating s LEFT JOIN recognised r USING (path) GROUP BY s.dir),
tags AS (
  SELECT path, list_sort(list_distinct(list(value))) AS licences
  FROM (SELECT path, trim(regexp_replace(trim(rest, E' \t'), '(\*/|-->)$', ''), E' \t') AS value
        FROM (SELECT path, unnest(regexp_extract_all(text, '(?i)SPDX-License-Identifier:([^\r\n]*)', 1)) AS rest FROM files))
  WHERE value != '' GROUP BY path),
nearest AS (
  SELECT f.path, c.dir, c.licences FROM files f JOIN covered c ON c.dir = '' OR f.dir = c.dir OR starts_with(f.dir, c.dir || '/')
  QUALIFY row_number() OVER (PARTITION BY f.path ORDER BY length(c.dir) DESC) = 1)
SELECT f.path, coalesce(t.licences, n.licences, []::VARCHAR[]) AS licences,
       CASE WHEN t.path IS NOT NULL THEN 'own' WHEN n.path IS NOT NULL THEN 'inherited' ELSE 'none' END AS basis,
       CASE WHEN t.path IS NULL THEN n.dir END AS licence_dir
FROM files f LEFT JOIN tags t USING (path) LEFT JOIN nearest n USING (path) WHERE NOT f.states
"""
