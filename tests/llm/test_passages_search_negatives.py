"""Repeated passages, ranked search and hard negatives against brute force. All rows are made up."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldledger.llm import hard_negatives, lexical_search, repeated_passages

# The last columns' names clash with those that the operators use inside.
DOCS = "doc_id long, text string, key string, block string, segment string"
VECTORS = "vec_id long, embedding array<float>, label int, point string, slab string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def docs(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows], DOCS)


def sample_texts(draw):
    words = [f"w{i}" for i in range(60)] + ["Éa", "x-y", "Und", "und"]
    passages = [[draw.choice(words) for _ in range(draw.randrange(10, 40))] for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [draw.choice(passages) if draw.random() < 0.4 else [draw.choice(words) for _ in range(draw.randrange(30))]
                 for _ in range(draw.randrange(4))]
        texts.append(draw.choice(["  ", "\n", "\t"]).join(" ".join(p) for p in parts))
    return texts + [None, "", " \n ", "one", texts[0], texts[1], " ".join(texts[:40]) * 5]


def without_repeats(rows, n):
    """The words left of each text, by looking every window up in all others."""
    order = [(math.inf if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in order:
        for j in range(len(words) - n + 1):
            window = tuple(words[j:j + n])
            first[window] = min(first.get(window, math.inf), i)
    left = []
    for i, words in order:
        gone = {j + k for j in range(len(words) - n + 1) if first[tuple(words[j:j + n])] < i for k in range(n)}
        left.append((len(words), " ".join(w for j, w in enumerate(words) if j not in gone), len(gone)))
    return left


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_passages_of_earlier_documents_go(spark, block_bytes):
    texts = sample_texts(random.Random(3))
    ids = [None if i % 17 == 5 else i // 2 if i > 60 else 3 * i for i in range(len(texts))]
    rows = list(zip(ids, texts))
    found = repeated_passages.without_repeats(docs(spark, rows), block_bytes=block_bytes).collect()
    assert collections.Counter((r["doc_id"], r["n_words"], r["text"], sum(s["length"] for s in r["spans"])) for r in found) == \
        collections.Counter((i, *left) for i, left in zip(ids, without_repeats(rows, 13)))


def test_removed_intervals_are_as_long_as_possible(spark):
    words = [f"a{i}" for i in range(40)]
    rows = [(1, " ".join(words[5:30])), (2, " ".join(words))]
    found = {r["doc_id"]: r for r in repeated_passages.without_repeats(docs(spark, rows)).collect()}
    assert found[1]["spans"] == [] and [tuple(s) for s in found[2]["spans"]] == [(5, 25)]


def test_empty_tables(spark):
    none = docs(spark, [])
    assert repeated_passages.without_repeats(none).collect() == []
    questions = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.search(none, questions).collect() == []
    assert lexical_search.search(docs(spark, [(1, "word")]), questions.limit(0)).collect() == []
    vectors = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") > 0).collect() == []


def ranked(documents, questions, k):
    counted = [(i, collections.Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER))))
               for i, t in documents if i is not None]
    counted = [(i, c) for i, c in counted if c]
    n_all, length = len(counted), sum(c.total() for _, c in counted)
    holding = collections.Counter(t for _, c in counted for t in c)
    out = []
    for item, text in questions:
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * n_all // length
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(re.findall(r"[a-z0-9éÉ]+", (text or "").translate(LOWER))) if t in c)
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_search_equals_scoring_every_document(spark, monkeypatch, small):
    if small:
        for name, value in (("ACCUMULATED", 20), ("RUN", 8), ("BLOCK_QUESTIONS", 2)):
            monkeypatch.setattr(lexical_search, name, value)
    texts = sample_texts(random.Random(4))
    rows = [(None if i % 19 == 7 else 1000 - i, text) for i, text in enumerate(texts)]
    questions = [(1, "w1 W2 w3 w4, w5 Éa"), (2, None), (3, ""), (4, "absent"), (5, "und w7 w7 w8"), (6, texts[3])]
    asked = spark.createDataFrame([(*q, "clash") for q in questions], "item_id long, text string, term string")
    found = lexical_search.search(docs(spark, rows), asked, segment_terms=500 if small else 1 << 20).collect()
    assert sorted(map(tuple, found)) == ranked(rows, questions, 10)


def mined(rows, positives=5, negatives=10):
    rows = [(i, np.floor(256 * np.array(v, dtype=np.float32).astype(float)), label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, point, label in rows:
        if i % 10:
            continue
        scored = sorted((-int(point @ v), j, own) for j, v, own in rows if len(v) == len(point) and j != i)
        for p, j, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [(n, x) for n, x, own in scored if own != label and 30 * -p <= 100 * -n <= 90 * -p][:negatives]
            out += [(i, j, rank, x, -p, -n) for rank, (n, x) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives_equal_comparing_all_vectors(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 3)
    draw = random.Random(5)
    same = [0.5] * 6
    rows = [(i, same if i % 3 == 0 else [draw.gauss(0.2, 0.4) for _ in range(6)], draw.randrange(4)) for i in range(700)]
    rows += [(None, same, 1), (800, None, 1), (801, same, None), (802, [float("nan")] + same[1:], 1), (803, [None] + same[1:], 2),
             (804, [float("inf")] + same[1:], 2), (810, [1.0, 2.0], 1), (811, [1.0, 1.0], 1), (812, [0.5, 1.0], 2), (820, [], 1)]
    vectors = spark.createDataFrame([(*row, "clash", "clash") for row in rows], VECTORS)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, tree_rows=150 if small else 8192).collect()
    assert sorted(map(tuple, found)) == mined(rows)


def test_vectors_that_boxes_cannot_part_are_read_in_few_runs(monkeypatch):
    draw = np.random.default_rng(6)
    points = np.floor(draw.normal(0, 100, (4000, 32)))
    points[3000:3500] = points[0]
    keys, labels = draw.permutation(4000), draw.integers(0, 3, 4000)
    keys[3500:3600] = keys[3400:3500]
    tree = hard_negatives.Tree(points, keys, labels, leaf=32)
    runs, add = [], hard_negatives.Wanted.add
    monkeypatch.setattr(hard_negatives.Wanted, "add", lambda *args: runs.append(1) or add(*args))
    for i in (0, 7, 3450):
        scores = points @ points[i]
        for same, least, most in ((True, -math.inf, math.inf), (False, 0.0, scores.max() / 5)):
            runs.clear()
            wanted = hard_negatives.Wanted(least, most, [])
            tree.search(points[i], labels[i], same, keys[i], [wanted], 10)
            fits = ((labels == labels[i]) == same) & (keys != keys[i]) & (scores >= least) & (scores <= most)
            assert wanted.best == sorted(zip(scores[fits], -keys[fits]), reverse=True)[:10]
            # 125 leaves: 1, 2, 4 and so on.
            assert len(runs) <= 7
