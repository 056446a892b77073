"""Quality rules: fixed limits on a text's counts, then boosted trees for the rest.

The counts of all documents are written once, as a table of numbers.  The trees learn from
labelled rows of that table, with constraints that keep their verdict explicable: more
symbols, repeated lines, repeated passages or capitals never make a text look better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.boosted_trees import Trees, train
from geoenrich.llm.sampling import draw_rows
from geoenrich.llm.text_statistics import COUNTS, count_texts
from geoenrich.llm.words import slices
from geoenrich.session import checkpoint_root

#: Labelled documents that the trees are fitted on, at most.
TRAINING_ROWS = 50_000
#: Texts with fewer words, or a larger share of repeated ones, always go.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Documents stay from this score on.
LEAST_SCORE = 0.3

#: Features by name, with the direction in which they may move the score.
FEATURES = {"symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1, "capitals": -1, "long_words": -1,
            "distinct_words": 0, "word_length": 0, "digits": 0, "sentence_ends": 0, "letters": 0}


def features(counts: pd.DataFrame) -> np.ndarray:
    """``FEATURES`` from the columns of ``COUNTS``; texts without words give zeros."""
    ratio = lambda part, whole: counts[part] / counts[whole].clip(lower=1)
    return np.column_stack([
        ratio("n_symbols", "n_words"), ratio("n_dup_lines", "n_lines"), ratio("n_repeat_words", "n_words"),
        ratio("n_upper", "n_letters"), ratio("n_long_words", "n_words"), ratio("n_distinct_words", "n_words"),
        ratio("word_chars", "n_words"), ratio("n_digits", "word_chars"), ratio("n_sentence_ends", "n_words"),
        ratio("n_letters", "word_chars")]).astype(float)


def count_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the counts of its whole text, one row per row of ``documents``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = count_texts(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in COUNTS)], ["doc_id", *COUNTS])

    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def choose_labels(labels: DataFrame, label: str = "quality", most_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id, _label`` of the labelled documents to learn from, at most ``most_rows`` drawn by hash."""
    known = labels.where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("_label"))
    return draw_rows(known, most_rows, "doc_id").checkpoint()


def learn(counts: DataFrame, chosen: DataFrame) -> Trees:
    """Fit the trees to the chosen labelled documents."""
    sample = counts.join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id", kind="stable")
    return train(features(sample), sample["_label"].to_numpy(), list(FEATURES.values()))


def _fails(counts: DataFrame | pd.DataFrame):
    """Whether texts fail the base rules; the same expression for Spark's and pandas' columns."""
    return (counts["n_words"] < LEAST_WORDS) | (counts["n_repeat_words"] > counts["n_words"] * MOST_REPEATED)


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed``, ``score`` and ``kept``.

    A document fails the base rules with fewer than ``LEAST_WORDS`` words or more than
    ``MOST_REPEATED`` of them in repeated passages; null and empty texts so always go.  Of
    the others those stay that the trees score at ``LEAST_SCORE`` or more.  Without any
    label every score is 0.5 and the base rules alone decide.
    """
    checkpoint_root(documents.sparkSession)
    counts = count_documents(documents).checkpoint()
    trees = learn(counts, choose_labels(labels))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=trees.scores(features(batch)))

    scored = counts.mapInPandas(score, f"{', '.join(f'{n} {t}' for n, t in counts.dtypes)}, score double")
    return scored.withColumn("base_failed", _fails(scored)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))


def drop_poor(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    Once the trees are fitted, each text is judged where it is read: no text is shuffled.
    """
    checkpoint_root(documents.sparkSession)
    chosen = choose_labels(labels)
    trees = learn(count_documents(documents.join(F.broadcast(chosen), "doc_id", "left_semi")), chosen)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            counts = pd.DataFrame(count_texts(part.column("text")))
            yield part.filter(pa.array(~_fails(counts) & (trees.scores(features(counts)) >= LEAST_SCORE)))

    return documents.mapInArrow(keep, documents.schema)
