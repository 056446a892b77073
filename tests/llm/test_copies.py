"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from geoenrich.llm import exact_copies, near_copies, passages, repeated_text
from geoenrich.llm.components import connected_components
from geoenrich.llm.suffixes import suffix_array

from .conftest import odd_texts, prose, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_id(rows) -> dict:
    return {row["doc_id"]: row for row in rows.collect() if row["doc_id"] is not None}


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_exact_copies(odd_documents):
    groups = defaultdict(list)
    for doc_id, text in [*enumerate(odd_texts()), (5, odd_texts()[5]), (None, odd_texts()[0])]:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), -1 if doc_id is None else doc_id))
    rows = exact_copies.mark_copies(odd_documents).collect()
    assert len(rows) == len(odd_texts()) + 2
    expected = {(None if doc_id < 0 else doc_id): (sha(text.encode()), len(group), min(group)[1])
                for text, group in groups.items() for _, doc_id in group}
    for row in rows:
        keep = -1 if row["keep_id"] is None else row["keep_id"]
        assert (row["text_sha256"], row["group_size"], keep) == expected[row["doc_id"]]
        assert row["kept"] == (row["doc_id"] == row["keep_id"])


def test_much_repeated_text_is_spread(spark, monkeypatch):
    """A text on half of all rows falls into many places and still is one group."""
    monkeypatch.setattr(exact_copies, "SHARD_COPIES", 50)
    documents = table(spark, ["the same", "the  same"] * 300 + [prose(i, 10) for i in range(600)])
    rows = by_id(exact_copies.mark_copies(documents))
    assert {(rows[i]["keep_id"], rows[i]["group_size"]) for i in range(600)} == {(1, 600)}
    assert all(rows[i]["kept"] for i in range(600, 1200))


def near_components(texts: list[str | None], percent: int = 85) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def changed(text: str, at: list[int]) -> str:
    words = text.split()
    for i in at:
        words[i] = f"new{i}"
    return " ".join(words)


def test_near_copies(odd_documents):
    rows = near_copies.mark_near_copies(odd_documents)
    assert rows.where("doc_id IS NULL AND kept AND component_id IS NULL").count() == 1
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in by_id(rows).items()} == near_components(odd_texts())


def test_near_copies_chained_through_others(spark):
    """The smallest document is similar to few of the others, which are linked in a chain."""
    base = prose(20, 200)
    texts = [changed(base, list(range(0, 5 * i, 5))) for i in range(12)] + [changed(base, [100 + i]) for i in range(40)]
    texts += [prose(40 + i // 2, 60) for i in range(20)]
    rows = by_id(near_copies.mark_near_copies(table(spark, texts)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in rows.items()} == near_components(texts)


def test_pipeline_drops_near_copies_from_four_fifths(spark):
    """Pairs at 0.81 are near copies in the pipeline and none at the default; 0.77 is too little for both."""
    texts = []
    for i in range(20):
        base = prose(60 + i, 200)
        texts += [base, changed(base, range(10, 10 + 10 * (4 + i % 2), 10))]
    documents = table(spark, texts)
    expected = {i for i, (_, component) in near_components(texts, 80).items() if i == component}
    assert len(expected) == 30 and len(set(near_components(texts).values())) == 40
    assert set(by_id(corpus_pipeline.near_duplicates(spark, documents, ""))) == expected
    assert near_copies.drop_near_copies(documents).count() == 40


def test_pruning_keeps_pairs_at_the_threshold():
    """Hardly any pair with the least similarity may fall below the fewest matches."""
    random = np.random.default_rng(1)
    matches = random.random((200_000, 144)) < near_copies.LEAST_PERCENT / 100
    for compared in (24, 72, 144):
        assert (matches[:, :compared].sum(axis=1) < near_copies.least_matches(compared)).mean() < 1e-4
        assert near_copies.least_matches(compared) > compared / 3


def test_components(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 139), (3, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 10 for i in range(10, 61)}, **{i: 7 for i in [7, *range(100, 140)]}}


def test_cover_has_every_difference():
    period, cover = passages.PERIOD, passages.COVER
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages(odd_documents):
    seen, expected = {}, {}
    for i, text in enumerate(odd_texts()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 49):
            if seen.setdefault(tuple(words[k:k + 50]), i) < i:
                gone[k:k + 50] = [True] * 50
        expected[i] = len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone) if not g).encode())
    rows = passages.remove_repeated_passages(odd_documents)
    assert rows.count() == len(odd_texts()) + 2 and rows.where("doc_id IS NULL AND n_removed = 0").count() == 1
    assert {i: (r["n_words"], r["n_removed"], r["kept_sha256"]) for i, r in by_id(rows).items()} == expected
    assert sum(removed > 0 for _, removed, _ in expected.values()) >= 4


@pytest.mark.parametrize("stretches", [repeated_text.STRETCHES, 2])
def test_repeated_text(odd_documents, monkeypatch, stretches):
    """The same result when anchors are divided over several blocks."""
    monkeypatch.setattr(repeated_text, "STRETCHES", stretches)
    seen, expected = set(), {}
    for i, text in enumerate(odd_texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\x01" * 100
            seen.add(data[k:k + 100])
        kept = bytes(byte for byte, g in zip(data, gone) if not g)
        expected[i] = len(data), sum(gone), len(re.findall(b"\x01+", gone)), sha(kept)
    rows = repeated_text.remove_repeated_text(odd_documents)
    assert rows.count() == len(odd_texts()) + 2
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for i, r in by_id(rows).items()} == expected


def test_suffix_array():
    random = np.random.default_rng(3)
    for size in [*range(12), 200, 500]:
        for letters in (1, 2, 200):
            text = random.integers(0, letters, size).astype(np.uint8).tobytes()
            assert suffix_array(text, 600).tolist() == sorted(range(size), key=lambda i: text[i:])


def test_empty_tables(no_documents):
    for operator in (exact_copies.mark_copies, near_copies.mark_near_copies, passages.remove_repeated_passages,
                     repeated_text.remove_repeated_text):
        assert operator(no_documents).collect() == []
