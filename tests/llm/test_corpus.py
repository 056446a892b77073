"""Mixing, packing, sharding, quality and licences on small made-up tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from geoenrich.llm import compression_quality, licences, mixing, packing, packing_plan, quality_rules, sharding
from geoenrich.llm.boosted_trees import train
from geoenrich.llm.queries import vocabulary_ranks

from .conftest import odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shares(sizes: dict, weights: dict) -> dict:
    """Targets by weight, at most three times a source's size, worked out source by source."""
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        weight = sum(w for s, w in weights.items() if s not in full)
        targets = {s: 3 * sizes[s] if s in full else rest * weights[s] / weight for s in sizes}
        over = {s for s in sizes if s not in full and targets[s] > 3 * sizes[s]}
        if not over:
            return targets
        full |= over


def test_mix_meets_targets(spark, monkeypatch):
    """Rounding in many small blocks and several rounds still meets every source's target."""
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 10)
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    sources = ["a", "b", "B", None, "é", "tiny"]
    rows = [(i, prose(i, 5 + i % 40), sources[i % 5] if i % 200 else "tiny") for i in range(1_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(documents, (5, 2, 1)).collect()
    sizes, taken, longest = Counter(), Counter(), Counter()
    for row in mixed:
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        longest[row["source"]] = max(longest[row["source"]], row["size"])
    order = sorted([s for s in sizes if s is not None]) + [None]
    targets = shares(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    assert len(mixed) == 1_000 and max(targets[s] / sizes[s] for s in sizes) == 3
    for row in mixed:
        assert row["target"] == pytest.approx(targets[row["source"]])
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= longest[source]
    assert sorted(mixed) == sorted(mixing.mix_sources(documents.repartition(7), (5, 2, 1)).collect())


def test_mix_odd_rows(odd_documents, no_documents):
    assert mixing.mix_sources(odd_documents, (5, 2, 1)).count() == odd_documents.count()
    mixed = mixing.take_mix(odd_documents, (5, 2, 1))
    assert mixed.columns == odd_documents.columns and mixed.count() > 0
    assert mixing.take_mix(no_documents, (5, 2, 1)).collect() == []


def test_packing(odd_documents, no_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(odd_documents, vocabulary_ranks()).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text in enumerate(odd_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        found = sorted(pieces[doc_id], key=lambda r: r["piece"])
        if doc_id == 5:                                              # this row is there twice
            assert found[::2] and len(found) == 2 * len(set(r["piece"] for r in found))
            continue
        assert [r["piece"] for r in found] == list(range(len(found)))
        assert found[0]["start"] == 0 and all(r["length"] == 1024 for r in found[1:])
        for row, end in zip(found, [*(r["start"] for r in found[1:]), len(ids)]):
            part = np.array(ids[row["start"]:end], dtype="<u4")
            assert (row["length"], row["ids_crc32"]) == (len(part), zlib.crc32(part.tobytes()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert packing.pack_documents(no_documents, vocabulary_ranks()).collect() == []


def test_packing_plan_is_dense():
    """As few sequences as best fit with the pieces in falling order needs, or nearly."""
    lengths = np.random.default_rng(5).integers(1, 1024, 20_000).tolist()
    free, opened = [0] * 1025, 0
    for length in sorted(lengths, reverse=True):
        at = next((f for f in range(length, 1025) if free[f]), None)
        opened += at is None
        at = 1024 if at is None else at
        free[at] -= at < 1024 or free[at] > 0
        free[at - length] += 1
    counts = Counter(lengths)
    large = {length: n for length, n in counts.items() if length > 204}
    groups, supply = packing_plan.group_lengths(large, 512), Counter()
    for length, n in large.items():
        assert groups[length] >= length
        supply[groups[length]] += n
    plan = packing_plan.configure(supply, 1024)
    used = Counter()
    for c in plan:
        assert sum(size * n for size, n in c.sizes.items()) <= 1024
        used.update({size: n * c.times for size, n in c.sizes.items()})
    assert used == supply
    spaces = Counter()
    for c in plan:
        spaces[1024 - sum(size * n for size, n in c.sizes.items())] += c.times
    _, new = packing_plan.fit_small({length: n for length, n in counts.items() if length <= 204}, spaces, 1024)
    assert sum(c.times for c in plan) + new <= 1.01 * opened


def test_shards(odd_documents, no_documents, spark):
    tree = sharding.even_tree(16)
    grown = sharding.add_shard(tree, 16)
    rows = sharding.assign_shards(odd_documents.select("doc_id", "text").union(
        spark.range(100, 4_100).selectExpr("id", "'x'")), tree, grown).collect()
    slots = defaultdict(list)
    for row in rows:
        assert row["grown_shard"] in (row["shard"], 16)
        slots[row["shard"]].append(row["slot"])
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.4 * min(map(len, slots.values()))
    sizes = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows}
    for doc_id, text in enumerate(odd_texts()):
        data = (text or "").encode()
        assert sizes[doc_id] == (len(data) + 1, zlib.crc32(data))
    assert sharding.assign_shards(no_documents, tree).collect() == []


def test_weights_move_only_their_subtree(spark):
    """Documents only leave the region whose weight fell; in the other one none moves."""
    tree = sharding.even_tree(16)
    lighter = {**tree, "region0": {**tree["region0"], "rack0": {**tree["region0"]["rack0"], 0: 0.25}}}
    ids = spark.range(4_000)
    rows = ids.select(sharding.shard_of(ids["id"], tree).alias("a"), sharding.shard_of(ids["id"], lighter).alias("b")).collect()
    moved = [(r["a"], r["b"]) for r in rows if r["a"] != r["b"]]
    assert moved and all(a // 8 == 0 for a, b in moved)
    assert Counter(r["b"] for r in rows)[0] < 0.4 * Counter(r["a"] for r in rows)[0]


def test_quality_rules(odd_documents, no_documents, labels):
    rows = {r["doc_id"]: r for r in quality_rules.judge(odd_documents, labels).collect()}
    for doc_id, text in enumerate(odd_texts()):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k:k + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        row = rows[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row["kept"] and row["base_failed"])
    kept = quality_rules.drop_poor(odd_documents, labels)
    assert kept.columns == odd_documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in rows.items() if r["kept"]}
    assert quality_rules.judge(no_documents, labels.limit(0)).collect() == []


def test_trees_learn_and_respect_directions():
    random = np.random.default_rng(2)
    rows = random.random((4_000, 3))
    target = (rows[:, 0] + 0.3 * np.sin(20 * rows[:, 1]) > 0.6).astype(int)
    model = train(rows[:3_000], target[:3_000], [1, 0, 0])
    assert ((model.scores(rows[3_000:]) > 0.5) == target[3_000:]).mean() > 0.93
    line = np.column_stack([np.linspace(-1, 2, 500), np.full(500, 0.4), np.full(500, 0.5)])
    assert (np.diff(model.scores(line)) >= 0).all()
    against = train(rows[:3_000], target[:3_000], [-1, 0, 0])
    assert (np.diff(against.scores(line)) <= 0).all()


def test_quality_on_held_out_labels(spark, sf001):
    """Learned from four fifths of the labels, both quality scores tell the rest apart."""
    documents, known = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    held_out = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0"
    for scored in (compression_quality.score_quality(documents, known.where(f"NOT {held_out}")),
                   quality_rules.judge(documents, known.where(f"NOT {held_out}"))):
        rows = scored.join(known, "doc_id").where(held_out).select("score", "quality").collect()
        good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
        above = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
        assert above > 0.95 and np.mean([g >= 0.3 for g in good]) > 0.95


def test_compression_scores_odd_rows(odd_documents, no_documents, labels):
    rows = compression_quality.score_quality(odd_documents, labels).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert {r["score"] for r in compression_quality.score_quality(odd_documents, labels.limit(0)).collect()} == {0.5}
    assert compression_quality.score_quality(no_documents, labels).collect() == []


def test_licences(spark):
    """Made-up files: their own notice counts first, then the nearest licence file above."""
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/x.txt", prose(1, 50)), ("a/b/c/y.txt", None),
        ("a/b/COPYING.md", f"{prose(2, 5)}.\nThis work is licensed under the GNU General Public License, version 3."),
        ("a/b/z.txt", f"{prose(3, 400)}\nlicensed under the APACHE license, version 2.0\n{prose(4, 9)}"), ("a/b/z.txt", "again"),
        ("d/x.txt", "The driver has a licence to drive and so does everybody else in the car."), ("top.txt", ""), (None, "MIT License"),
    ]
    rows = licences.scan_licences(spark.createDataFrame([(*f, "x") for f in files], "path string, text string, licence_note string"))
    found = {(r["path"], r["licence"], r["basis"], r["stated_in"]) for r in rows.collect()}
    assert rows.count() == len(files) and found == {
        ("a/LICENSE", "MIT", "notice", "a/LICENSE"), ("a/x.txt", "MIT", "directory", "a/LICENSE"),
        ("a/b/c/y.txt", "GPL-3.0", "directory", "a/b/COPYING.md"), ("a/b/COPYING.md", "GPL-3.0", "notice", "a/b/COPYING.md"),
        ("a/b/z.txt", "Apache-2.0", "notice", "a/b/z.txt"), ("d/x.txt", None, None, None), ("top.txt", None, None, None),
        (None, None, None, None)}
    assert licences.scan_licences(spark.createDataFrame([], "path string, text string")).collect() == []


def test_licences_of_usual_headers_and_texts(spark):
    """Headers and licence files as projects have them; holders and code are made up."""
    texts = dict(licences.full_texts())
    comment = lambda text: "/*\n" + "".join(f" * {line}\n" for line in text.splitlines()) + " */\nint main() {}"
    gpl = texts["GPL-3.0"]
    header = gpl[gpl.index("    This program is free software"):gpl.index("Also add information")]
    apache = texts["Apache-2.0"]
    cases = [
        ("MIT", "# SPDX-License-Identifier: MIT\nimport os"), ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\n"),
        ("Zlib", "// SPDX-License-Identifier: Zlib\n"), ("GPL-3.0", comment(header)), ("MIT", "Distributed under the MIT License."),
        (None, "Distributed under the Acme License."), ("GPL-2.0 OR MIT", "# SPDX-License-Identifier: (GPL-2.0 OR MIT)\n"),
        ("MIT", "# spdx-license-identifier: mit\n"), ("MIT", "<!--SPDX-License-Identifier: MIT-->\n"),
        ("Apache-2.0", "It says SPDX-License-Identifier: Apache-2.0."), ("LGPL-2.1", "# SPDX-License-Identifier: LGPL-2.1-or-later\n"),
        ("GPL-3.0", "Licensed under the GNU GPL v3."), ("GPL-2.0", "// released under the GPLv2"), ("LGPL-3.0", "Licensed under the LGPLv3."),
        ("MIT", "This code is released under the terms of the MIT license. See LICENSE for more information."),
        ("Apache-2.0", "Acme is distributed under the Apache 2.0 license."), (None, "He holds a driving licence of the second class."),
        ("Apache-2.0", comment(apache[apache.index("   Licensed under the Apache"):])),
        *((name, comment(f"Copyright 2020 Acme\n\n{texts[name]}")) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")),
        ("MIT", texts["MIT"].split("\n\n")[0].replace("\n", " ")),
    ]
    files = [(f"{i}/x.c", text) for i, (_, text) in enumerate(cases)] + [(f"{name}/LICENSE", text) for name, text in texts.items()]
    found = {r["path"]: r["licence"] for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {f"{i}/x.c": name for i, (name, _) in enumerate(cases)} | {f"{name}/LICENSE": name for name in texts}


def test_licence_similarity_by_hand(spark):
    """Cosines worked out word by word, on made-up files of one line; columns of the same names are replaced."""
    notices = [("A-1", "Alpha licence one one"), ("B-1", "beta licence of the public")]
    texts = ["alpha licence one", "the alpha licence", "beta licence of the the public", "beta licence of all", "of the", "one"]
    words = [text.split() for text in texts]

    def vector(text: str) -> dict:
        counts = Counter(text.lower().split())
        weights = {w: n * (1 - np.log(max(sum(w in file for file in words) / len(words), licences.LEAST_SHARE))) for w, n in counts.items()}
        length = np.sqrt(sum(v * v for v in weights.values()))
        return {w: v / length for w, v in weights.items()}

    expected = {}
    for i, text in enumerate(texts):
        best = max((sum(v * vector(notice).get(w, 0) for w, v in vector(text).items()), name) for name, notice in notices)
        if "licence" in text and best[0] >= licences.LEAST_COSINE:
            expected[f"{i}/x"] = (best[1], pytest.approx(best[0], abs=1e-6))
    files = spark.createDataFrame([(f"{i}/x", text, "x", 0) for i, text in enumerate(texts)], "path string, text string, licence string, similarity int")
    rows = licences.scan_licences(files, notices)
    assert rows.columns == ["path", "licence", "similarity", "basis", "stated_in"] and len(expected) >= 2
    assert {r["path"]: (r["licence"], r["similarity"]) for r in rows.where("licence IS NOT NULL").collect()} == expected


def test_licences_do_not_depend_on_corpus_size(spark):
    """A made-up notice with a name in it scores alike among few and many files."""
    notice, scores = "Licensed under the Apache License, Version 2.0, by Acme.", []
    for copies in (1, 50):
        files = spark.range(1_000 * copies).selectExpr(
            "concat('d', id, '/x.txt') AS path",
            f"CASE WHEN id = 0 THEN '{notice}' WHEN id % 100 = 1 THEN 'licensed under the apache license version 2 0' "
            "WHEN id % 2 = 0 THEN 'the word by word' ELSE 'other words' END AS text")
        scores += [r["similarity"] for r in licences.scan_licences(files).where("path = 'd0/x.txt'").collect()]
    assert scores[0] > 0.7 and scores[1] == pytest.approx(scores[0], abs=0.01)


def test_pipeline_stages(spark, odd_documents, no_documents, tmp_path):
    """Every stage takes odd and empty tables, and all but the last keep the columns."""
    spark.createDataFrame([(i, 1) for i in range(0, 30, 2)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for documents in (odd_documents, no_documents):
            result = stage(spark, documents, str(tmp_path))
            assert name == "pack" or result.columns == documents.columns
            assert (result.count() > 0) == (documents is odd_documents)


def test_pipeline_run(spark, sf0001):
    sequences = corpus_pipeline.run(spark, sf0001).groupBy("sequence_id").sum("length").collect()
    assert sequences and max(r[1] for r in sequences) <= 1024
