"""Spelling variants: words one edit apart, found through their letter counts.

Two words that differ by one inserted, deleted or replaced character have letter counts at a
squared distance of at most two.  Words are laid out in blocks, and one matrix product of two
blocks' letter counts gives the squared distances of all their pairs at once; the few pairs
at most two apart are then compared letter by letter.

A block holds the words with the same number of letters from each of ``LETTER_GROUPS``, hence
of one length.  One edit changes these numbers by one in at most two groups, so each block
has to meet itself and ``len(LETTER_GROUPS)`` blocks of the next length below, and half of its
neighbours of the same length (the other half comes to meet it).  Large blocks are cut into
tiles, so a task holds two tiles at a time, however many words there are.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.checkpoints import settle

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word's form is at least so many times as frequent as the word.
FORM_RATIO = 10

#: The letters of words in lower case, in groups of about equal frequency in European languages.
#: All letters that are not listed make up the last group.
LETTER_GROUPS = ("eiu", "atlh", "onsc", None)

#: Most words, and most characters, in a tile.
TILE_WORDS, TILE_CHARACTERS = 2_048, 1 << 22
#: Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 300_000

_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
_TILES = "block array<int>, tile long, words array<binary>, counts array<long>"


def count_words(documents: DataFrame, misspell: int | None = None, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word, n``: how often each word of at least ``least_length`` letters occurs in all texts.

    A word is a maximal run of ``[A-Za-z\\u00C0-\\u00FF]``, with A-Z in lower case.  With
    ``misspell``, every word of one in so many pairs of document and word loses one letter, which
    gives test data for the search: the pair's CRC-32 picks both the pair and the letter.
    Null texts have no words.
    """
    runs = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not text.is_valid:
                    continue
                lowered = text.as_py().encode().lower().decode()          # bytes lower only A-Z
                for word, n in Counter(runs.findall(lowered)).items():
                    if misspell:
                        draw = zlib.crc32(f"{doc_id}:{word}".encode())
                        if draw % misspell == 0:
                            at = draw % len(word)
                            word = word[:at] + word[at + 1:]
                    found[word] += n
                if len(found) >= COUNTED_WORDS:
                    yield pa.record_batch([list(found), list(found.values())], schema=_COUNTS)
                    found.clear()
        yield pa.record_batch([list(found), list(found.values())], schema=_COUNTS)

    counted = documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return counted.where(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n"))


def _block(word) -> F.Column:
    """How many letters of each group a word has."""
    named = [F.length(word) - F.length(F.translate(word, letters, "")) for letters in LETTER_GROUPS if letters]
    rest = F.length(F.translate(word, "".join(letters for letters in LETTER_GROUPS if letters), ""))
    return F.array(*named, rest)


def _cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather sorted words of one block into rows of bounded size."""
    schema = pa.schema([("block", pa.list_(pa.int32())), ("words", pa.list_(pa.binary())), ("counts", pa.list_(pa.int64()))])
    block, words, counts, characters = None, [], [], 0
    for batch in batches:
        for key, word, n in zip(*(batch.column(c).to_pylist() for c in ("block", "word", "n"))):
            if words and (key != block or len(words) == TILE_WORDS or characters + len(word) > TILE_CHARACTERS):
                yield pa.record_batch([[block], [words], [counts]], schema=schema)
                words, counts, characters = [], [], 0
            block = key
            words.append(word.encode("latin-1"))                          # all letters are below U+0100
            counts.append(n)
            characters += len(word)
    if words:
        yield pa.record_batch([[block], [words], [counts]], schema=schema)


def _meeting_blocks(block) -> F.Column:
    """The blocks that a block's tiles go to: its own, half of those of its length with one letter
    in another group, and those with one letter less."""
    groups = range(len(LETTER_GROUPS))
    steps = [[0] * len(groups)]
    steps += [[-(g == a) for g in groups] for a in groups]
    steps += [[(g == b) - (g == a) for g in groups] for a in groups for b in groups if a < b]
    return F.array(*[F.array(*[(block[g] + step).cast("int") for g, step in enumerate(s)]) for s in steps])


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    """Per row of ``letters`` (words of one length), how often each letter occurs."""
    cells = letters + np.arange(0, 256 * len(letters), 256)[:, None]
    return np.bincount(cells.ravel(), minlength=256 * len(letters)).reshape(-1, 256)


def one_edit_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of ``left`` and ``right`` differ by exactly one edit.

    Each side holds words of one length, those on the right as long or one letter longer.
    """
    width = left.shape[1]
    same = left == right[:, :width]
    if right.shape[1] == width:
        return (~same).sum(1) == 1
    first = np.where(same.all(1), width, (~same).argmax(1))                # letters before the inserted one
    behind = left == right[:, 1:]
    return first + np.where(behind.all(1), width, (~behind[:, ::-1]).argmax(1)) >= width


def _near_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of words one edit apart."""
    a, b = _letter_counts(left), _letter_counts(right)
    used = np.flatnonzero(a.any(0) | b.any(0))
    kind = np.float32 if right.shape[1] < 2_000 else np.float64            # sums stay exact
    half_a, half_b = (a * a).sum(1) / 2, (b * b).sum(1) / 2
    # With these two more columns the product is minus half the squared distance.
    a = np.column_stack([a[:, used], -half_a, np.ones(len(a))]).astype(kind)
    b = np.column_stack([b[:, used], np.ones(len(b)), -half_b]).astype(kind)
    i, j = np.nonzero(a @ b.T >= -1)
    step = max(1, TILE_CHARACTERS // right.shape[1])
    near = [one_edit_apart(left[i[s:s + step]], right[j[s:s + step]]) for s in range(0, len(i), step)]
    near = np.concatenate(near) if near else np.zeros(0, bool)
    return i[near], j[near]


_LINKS = "word string, n_near long, form_n long, form string"
#: Bytes of links that a task gathers before it sums them up by word.
GATHERED_BYTES = 1 << 26


def _best_of(links: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Sum up links (word, other word, its count) by word."""
    word, form, form_n = (np.concatenate(part) for part in zip(*links))
    order = np.lexsort((form, -form_n, word))
    first = np.flatnonzero(np.concatenate([[True], word[order][1:] != word[order][:-1]]))
    best = order[first]
    text = lambda words: pa.array([w.decode("latin-1") for w in words.tolist()], pa.string())
    return pa.record_batch([text(word[best]), np.diff([*first, len(word)]), form_n[best], text(form[best])],
                           names=["word", "n_near", "form_n", "form"])


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word, how many near words it has in the tiles it meets here, and the most frequent one."""
    links, gathered, widest = [], 0, 0
    for batch in batches:
        for row in range(batch.num_rows):
            sides = []
            for side in ("", "other_"):
                words = batch.column(f"{side}words")[row].values
                letters = np.frombuffer(b"".join(words.to_pylist()), np.uint8).reshape(len(words), -1)
                sides.append((letters, batch.column(f"{side}counts")[row].values.to_numpy()))
            (left, n_left), (right, n_right) = sides
            i, j = _near_pairs(left, right)
            if batch.column("same")[row].as_py():                         # a tile with itself has each pair twice
                i, j = i[i < j], j[i < j]
            if not len(i):
                continue
            width = right.shape[1]
            step = max(1, GATHERED_BYTES // (4 * width))
            for at in range(0, len(i), step):
                s, t = i[at:at + step], j[at:at + step]
                if links and (gathered + len(s)) * max(widest, width) * 4 > GATHERED_BYTES:
                    yield _best_of(links)                                 # all words take the widest one's space there
                    links, gathered, widest = [], 0, 0
                a, b = (np.ascontiguousarray(letters[rows]).view(f"S{letters.shape[1]}").ravel() for letters, rows in ((left, s), (right, t)))
                links += [(a, b, n_right[t]), (b, a, n_left[s])]
                gathered, widest = gathered + len(s), max(widest, width)
    if links:
        yield _best_of(links)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form_n, form`` for every word with a word one edit away.

    ``words`` has distinct ``word`` and their counts ``n``.  ``n_near`` is the number of near
    words, ``form`` the most frequent of them (of equals, the first in code-point order).
    """
    spark = words.sparkSession
    blocks = words.select(_block(F.col("word")).alias("block"), "word", "n")
    tiles = blocks.repartitionByRange("block", "word").sortWithinPartitions("block", "word").mapInArrow(
        _cut_tiles, "block array<int>, words array<binary>, counts array<long>")
    tiles = settle(tiles.withColumn("tile", F.monotonically_increasing_id()))
    visitors = tiles.select(F.explode(_meeting_blocks(F.col("block"))).alias("block"), F.col("block").alias("home"),
                            F.col("tile").alias("other_tile"), F.col("words").alias("other_words"), F.col("counts").alias("other_counts"))
    # The tables are small for the work that they make, so they are dealt out by pair, not by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = tiles.join(visitors, "block").where("home != block OR other_tile >= tile").repartition(tasks, "tile", "other_tile").select(
        "words", "counts", "other_words", "other_counts", (F.col("tile") == F.col("other_tile")).alias("same"))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return pairs.mapInArrow(_compare_tiles, _LINKS).groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form"))


def _follow(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word's chain of forms ends.  Every step at least multiplies the
    count by the ratio, so chains are short, and each round doubles the steps taken."""
    roots = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        stepped = settle(roots.join(further, "root", "left").select(
            "word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")))
        if stepped.where("_moved").isEmpty():
            return stepped.drop("_moved")
        roots = stepped.drop("_moved")


def group_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Give every word its usual spelling.

    ``words`` has distinct words and their counts, as ``count_words`` returns; other columns are
    left out.  Returns ``word, n, n_near, form, form_n, root``: the number of words one edit away,
    the most frequent of them if it is at least ``ratio`` times as frequent as the word (else
    null), its count, and the word at which the chain of forms ends (the word itself without a
    form).  Words with the same root are variants of one word.  An empty table gives an empty one.
    """
    words = settle(words.select("word", "n"))
    near = words.join(near_words(words), "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[
        F.when(F.col("form_n") >= ratio * F.col("n"), F.col(c)).alias(c) for c in ("form", "form_n")])
    near = settle(near)
    roots = _follow(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
