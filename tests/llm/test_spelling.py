"""Spelling variants against a comparison of every word with every other one."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from geoenrich.llm import spelling

from .conftest import odd_texts, table

RUN = re.compile("[A-Za-zÀ-ÿ]+")


def edits(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``b`` out of ``a``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int], ratio: int = 10) -> set[tuple]:
    near = {w: [v for v in counts if edits(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[word]:
            forms[word] = best
    rows = set()
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, counts[word], len(near[word]), forms.get(word), counts.get(forms.get(word)), root))
    return rows


def variants(words) -> set[tuple]:
    rows = spelling.group_variants(words).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


@pytest.mark.parametrize("tile", [3, 2_048])
def test_variants_equal_brute_force(spark, monkeypatch, tile):
    """Chains of forms, ties, anagrams, repeated letters, accents and very long words; in small
    tiles every block meets itself in several parts."""
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    draw, words = random.Random(5), {}
    for base in ("straße", "garden", "aaaaaaaa", "épicéa", "mountain", "x" * 5_000, "ab" * 40):
        word, n = base, 4_000_000
        for _ in range(12):
            words.setdefault(word, n)
            at, n = draw.randrange(len(word)), max(1, n // draw.choice([1, 3, 11]))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice("abeéÿß") + word[at:], word[:at] + draw.choice("abst") + word[at + 1:]])
            words.setdefault(word[::-1], n)
            words.setdefault(draw.choice("ab") + word, n)
    rows = spark.createDataFrame([(w, n, "extra") for w, n in words.items()], "word string, n long, form string")
    assert variants(rows) == expected(words)


def test_counts_and_odd_texts(spark, documents, no_documents):
    """Only A-Z change case, and a share of the words loses the letter that its checksum names."""
    for misspell in (None, 3):
        counts = Counter()
        for doc_id, text in enumerate(odd_texts()):
            for run in RUN.findall(text or ""):
                run = re.sub("[A-Z]", lambda letter: letter.group().lower(), run)
                draw = zlib.crc32(f"{doc_id}:{run}".encode())
                if misspell and draw % misspell == 0:
                    run = run[:draw % len(run)] + run[draw % len(run) + 1:]
                counts[run] += 1
        counted = dict(map(tuple, spelling.count_words(documents, misspell).collect()))
        assert counted == {word: n for word, n in counts.items() if len(word) >= 7}
    assert variants(spelling.count_words(no_documents)) == set()
    assert dict(map(tuple, spelling.count_words(table(spark, ["ÀÉÎÕÜßÿ Àéîõüßÿ ABCDEFG×"])).collect())) == {
        "ÀÉÎÕÜßÿ": 1, "Àéîõüßÿ": 1, "abcdefg×": 1}


def test_one_edit_apart():
    words = ["banana", "bandana", "banan", "bahama", "xanana", "bananas", "abnana", "aaaaaa", "aaaaaaa"]
    letters = {w: np.frombuffer(w.encode(), np.uint8)[None] for w in words}
    for a in words:
        for b in words:
            if 0 <= len(b) - len(a) <= 1:
                assert spelling.one_edit_apart(letters[a], letters[b])[0] == edits(a, b), (a, b)
