"""Fill-in-the-middle examples: a text's middle part moved behind the rest, and back again.

A text is cut twice, into prefix, middle and suffix.  A model trained on
``<P>prefix<S>suffix<M>middle`` (form ``psm``) or ``<S>suffix<P>prefix<M>middle`` (form
``spm``) learns to fill a gap from both sides.  The sentinels are put in where the text is
cut, and then two neighbouring blocks of the byte array change places within it: reversing
each block and then both together is a rotation that needs no second array.  Turning the
blocks back and taking the sentinels out gives the text again, byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from geoenrich.llm.words import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of a hundred texts, so many stay as they are, and so many of the others start with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20


def exchange(data: bytearray, start: int, middle: int, end: int) -> None:
    """Let the blocks ``start:middle`` and ``middle:end`` change places, by three reversals."""
    view = np.frombuffer(data, np.uint8)
    for a, b in ((start, middle), (middle, end), (start, end)):
        half = (b - a) // 2
        head, tail = view[a:a + half], view[b - half:b]
        kept = head.copy()
        head[:] = tail[::-1]
        tail[:] = kept[::-1]


def draws(doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on the document's identifier alone."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def form_text(text: bytes, drawn: list[int]) -> tuple[int, str, int | None, int | None, bytes]:
    """A UTF-8 text's characters, form, prefix and middle length (in characters) and output."""
    letters = np.frombuffer(text, np.uint8)
    starts = np.flatnonzero((letters & 0xC0) != 0x80)                     # the first byte of every character
    n = len(starts)
    if not n or drawn[2] % 100 >= 100 - PLAIN_PERCENT or any(sentinel in text for sentinel in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = sorted(draw % (n + 1) for draw in drawn[:2])
    a, b = (int(starts[cut]) if cut < n else len(text) for cut in (first, second))
    data = bytearray(text)
    data[b:b] = SUFFIX
    data[a:a] = MIDDLE
    data[:0] = PREFIX
    a, b = a + 3, b + 6                                                    # where <M> and <S> are now
    if drawn[3] % 100 < SUFFIX_FIRST_PERCENT:
        form = "spm"
        exchange(data, 0, b, len(data))                                    # <P>prefix<M>middle | <S>suffix
    else:
        form = "psm"
        exchange(data, a, b, len(data))                                    # <M>middle | <S>suffix
    return n, form, first, second - first, bytes(data)


def restore_text(output: bytes, form: str) -> bytes:
    """The text from which ``form_text`` made this output."""
    if form == "plain":
        return output
    data = bytearray(output)
    suffix, middle = data.index(SUFFIX), data.index(MIDDLE)
    if form == "psm":
        exchange(data, suffix, middle, len(data))                          # back to <P>prefix<M>middle<S>suffix
    else:
        exchange(data, 0, data.index(PREFIX), len(data))
    a = data.index(MIDDLE)
    b = data.index(SUFFIX, a)
    del data[b:b + 3], data[a:a + 3], data[:3]
    return bytes(data)


def fill_in_middle(documents: DataFrame) -> DataFrame:
    """Turn every document into a fill-in-the-middle example.

    Returns one row per row of ``documents``: ``doc_id, n, form, prefix_chars, middle_chars,
    output``; other columns are left out.  ``n`` and the lengths count characters (code points).
    Cuts and form follow from ``doc_id``, so reruns agree, and rows that share one (or have none)
    are cut at the same shares.  One text in ten stays ``plain``, as do empty and null texts and
    texts that already hold a sentinel; their lengths are null.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text").cast(pa.binary()).fill_null(b"")
            rows = [form_text(text.as_py(), draws(doc_id)) for doc_id, text in zip(part.column("doc_id").to_pylist(), texts)]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        convert, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(examples: DataFrame) -> DataFrame:
    """The texts that examples were made from: ``output`` becomes ``text``, other columns stay."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "output"):
            outputs = part.column("output").cast(pa.binary())
            texts = [restore_text(output.as_py(), form) for output, form in zip(outputs, part.column("form").to_pylist())]
            at = part.schema.get_field_index("output")
            yield part.set_column(at, "text", pa.array(texts, pa.binary()).cast(pa.string()))

    schema = StructType([StructField("text", StringType()) if field.name == "output" else field for field in examples.schema])
    return examples.mapInArrow(convert, schema)
