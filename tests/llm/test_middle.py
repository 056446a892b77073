"""Fill-in-the-middle examples are built as described and give the text back."""

from __future__ import annotations

import random

from geoenrich.llm import middle

from .conftest import odd_texts, table


def built(text: str, doc_id: int | None) -> tuple:
    """The example by plain string operations."""
    first, second, plain, order = middle.draws(doc_id)
    n = len(text)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((first % (n + 1), second % (n + 1)))
    parts = {"P": text[:a], "M": text[a:b], "S": text[b:]}
    form = "spm" if order % 100 < 20 else "psm"
    return n, form, a, b - a, "".join(f"<{part}>{parts[part]}" for part in form.upper())


def test_examples_and_restored_texts(spark, odd_documents, no_documents):
    """Odd texts, texts with sentinels or parts of them, and characters of one to four bytes."""
    draw = random.Random(3)
    texts = odd_texts() + ["<P>", "a<S>b", "<M", "<", "P>", "<<P", "🙂"] + [
        "".join(draw.choices(["<", "P>", "S>", "M>", "é", "漢", "🙂", "a ", "\n"], k=draw.randint(1, 9))) for _ in range(300)]
    examples = middle.fill_in_middle(table(spark, texts))
    restored = {r["doc_id"]: r["text"] for r in middle.restore_texts(examples).collect()}
    forms = set()
    for row in examples.collect():
        assert tuple(row)[1:] == built(texts[row["doc_id"]] or "", row["doc_id"])
        forms.add(row["form"])
    assert forms == {"plain", "psm", "spm"}
    assert restored == {i: text or "" for i, text in enumerate(texts)}
    assert middle.fill_in_middle(odd_documents).count() == odd_documents.count()
    assert middle.restore_texts(middle.fill_in_middle(no_documents)).collect() == []


def test_exchange_in_place():
    for start, cut, end in ((0, 2, 7), (0, 0, 7), (1, 6, 7), (2, 4, 6), (3, 3, 3)):
        data = bytearray(b"abcdefg")
        middle.exchange(data, start, cut, end)
        assert data == b"abcdefg"[:start] + b"abcdefg"[cut:end] + b"abcdefg"[start:cut] + b"abcdefg"[end:]
