"""Quality scores from compression: does a text look more like good or like bad texts?

Two zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad.  A text is compressed with either; the dictionary of its own kind saves more
bytes.  The difference of both sizes, divided by the text's length, is calibrated on
labelled texts that the dictionaries used for it were not built from.

Texts are compressed in blocks, each with the fresh dictionary: in one long frame a text's
own beginning would soon replace the dictionary, and long texts would all look alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.sampling import draw_rows
from geoenrich.llm.words import slices, text_bytes
from geoenrich.session import checkpoint_root

BLOCK_BYTES = 2_048
LEVEL = 3
DICTIONARY_BYTES = 256 << 10
#: Labelled texts of either kind that a dictionary is built from, at most, two blocks of each.
DICTIONARY_TEXTS = 3_000
#: One labelled text in so many is set aside for the calibration, which is fitted on so many at most.
CALIBRATION_SHARE, CALIBRATION_TEXTS = 4, 50_000
#: Texts count as good from this score on.
LEAST_SCORE = 0.3


@dataclass(frozen=True)
class Calibration:
    """A rising line through ``(difference, share of good texts)`` points."""

    difference: np.ndarray
    share: np.ndarray

    def scores(self, difference: np.ndarray) -> np.ndarray:
        return np.interp(difference, self.difference, self.share)


def calibrate(difference: np.ndarray, good: np.ndarray, groups: int = 200) -> Calibration:
    """Shares of good texts in groups of neighbouring differences, made to rise by pooling."""
    if not len(good):
        return Calibration(np.zeros(1), np.full(1, 0.5))
    order = np.argsort(difference, kind="stable")
    pools: list[list[float]] = []                      # texts, sum of differences, good texts
    for part in np.array_split(order, min(groups, len(order))):
        pools.append([len(part), difference[part].sum(), good[part].sum()])
        while len(pools) > 1 and pools[-2][2] * pools[-1][0] >= pools[-1][2] * pools[-2][0]:
            pools[-2:] = [[a + b for a, b in zip(*pools[-2:])]]
    texts, sums, goods = np.array(pools).T
    return Calibration(sums / texts, (goods + 0.5) / (texts + 1))


def build_dictionary(samples: list[bytes]) -> bytes:
    """A zstandard dictionary, or the samples themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)


def size_differences(documents: DataFrame, good: bytes, bad: bytes) -> DataFrame:
    """``doc_id`` and ``difference``: compressed size as a bad text less that as a good one,
    per byte of the whole text; 0 for null and empty texts."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_good, as_bad = _compressor(good), _compressor(bad)
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            data, saved = memoryview(data), np.zeros(part.num_rows)
            for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                blocks = [data[k:min(k + BLOCK_BYTES, end)] for k in range(start, end, BLOCK_BYTES)]
                saved[i] = sum(len(as_bad.compress(b)) - len(as_good.compress(b)) for b in blocks) / max(end - start, 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(saved)], ["doc_id", "difference"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, difference double")


def _samples(documents: DataFrame, chosen: DataFrame) -> list[bytes]:
    """The first and the middle block of every chosen text."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    middle = F.greatest(F.floor(F.octet_length(text) / (2 * BLOCK_BYTES)) * BLOCK_BYTES + 1, F.lit(1)).cast("int")
    rows = documents.join(F.broadcast(chosen), "doc_id").select(
        "doc_id", F.substring(text, 1, BLOCK_BYTES).alias("first"),
        F.when(middle > 1, text.substr(middle, F.lit(BLOCK_BYTES))).alias("middle")).collect()
    return [bytes(block) for row in sorted(rows) for block in (row["first"], row["middle"]) if block]


def score_quality(documents: DataFrame, labels: DataFrame, label: str = "quality",
                  learnable: Column | None = None) -> DataFrame:
    """One row per document: ``doc_id, difference, score, predicted``.

    ``labels`` has ``doc_id`` and the label, 1 for good; ``learnable`` restricts the labelled
    rows that may be learned from.  Null and empty texts get the score of texts that either
    dictionary serves alike; without labels to calibrate on every score is 0.5.
    """
    checkpoint_root(documents.sparkSession)
    known = labels.where(F.col(label).isNotNull() & (F.lit(True) if learnable is None else learnable)).select(
        "doc_id", F.col(label).cast("int").alias("_good"))
    def dictionaries(taught: DataFrame) -> list[bytes]:
        return [build_dictionary(_samples(documents, draw_rows(taught.where(F.col("_good") == kind), DICTIONARY_TEXTS, "doc_id").select(
            "doc_id").checkpoint())) for kind in (1, 0)]

    # The calibration must see texts that the dictionaries don't know, so a share of the labels, set
    # aside by hash, is measured with dictionaries built from the others.
    set_aside = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION_SHARE)) == 0
    unknown = draw_rows(known.where(set_aside), CALIBRATION_TEXTS, "doc_id").checkpoint()
    fitted = size_differences(documents.join(F.broadcast(unknown), "doc_id", "left_semi"), *dictionaries(known.where(~set_aside))).join(
        F.broadcast(unknown), "doc_id").toPandas()
    calibration = calibrate(fitted["difference"].to_numpy(), fitted["_good"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = calibration.scores(batch.column("difference").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    measured = size_differences(documents, *dictionaries(known))
    kind = measured.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(score, f"doc_id {kind}, difference double, score double").withColumn(
        "predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
