"""Small document tables with every kind of odd row.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept string, copies string, "
          "anchor string, component string")


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghinorstu", k=draw.randint(2, 9))) for _ in range(words))


def odd_texts() -> list[str | None]:
    base, other, shared = prose(1, 120), prose(2, 300), prose(3, 70)
    near = base.split()
    near[60] = "changed"
    return [
        base, base, base.replace(" ", "\n", 5), " ".join(near), base.upper(), other, f"{prose(4, 20)} {shared} {prose(5, 30)}",
        f"{shared} {prose(6, 40)}", f"{prose(7, 9)}\t{shared}", None, "", " \t\r\n\x0b\f", "one", "two words", "a b c d", "a b c d e",
        "a b c d e f g", "x" * 5_000, "word " * 400, "é à ü 漢字 🙂 " * 30, prose(8, 30_000), f"{prose(9, 60)}\n" * 3,
        None, "", "<|endoftext|> is text", "a\x85b c",
    ]


def table(spark, texts, first_id: int = 0):
    """Documents with extra columns whose names operators may also use."""
    rows = [(first_id + i, text, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, "kept", None, "", "c")
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts, one row twice and one row without an identifier."""
    documents = table(spark, odd_texts())
    extra = [(5, odd_texts()[5], None, "s2", None, "kept", None, "", "c"), (None, prose(1, 120), None, None, None, None, None, None, None)]
    return documents.union(spark.createDataFrame(extra, SCHEMA)).repartition(3)


@pytest.fixture(scope="session")
def documents(spark):
    """The odd texts with an identifier each."""
    return table(spark, odd_texts()).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def labels(spark):
    """Every second document has a label; texts without words are bad."""
    return spark.createDataFrame([(i, int(bool(text and text.strip())), None) for i, text in enumerate(odd_texts()) if i % 2 == 0],
                                 "doc_id long, quality int, toxic int")
