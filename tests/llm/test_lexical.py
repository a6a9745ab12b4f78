"""Ranked search against scoring every document.  All texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from storeline.llm import impact_tree, lexical

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = [(1, "river stone river"), (2, None), (3, "..."), (4, "nowhere"), (5, "ÉTÉ été Lamp_7 the the"), (None, "the"), (7, "the river"), (7, "the river")]


def expected(docs, items, k):
    held = [(i, Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))) for i, t in docs]
    n, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * sum(c.values()) * n // total)))
                        for t in TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if t in c)
            if score and i is not None:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("tree_documents, block_characters", [(1 << 14, 4_000_000), (90, 12)])
def test_matches_scoring_every_document(spark, monkeypatch, tree_documents, block_characters):
    monkeypatch.setattr(lexical, "TREE_DOCUMENTS", tree_documents)
    monkeypatch.setattr(lexical, "BLOCK_CHARACTERS", block_characters)
    rng = np.random.default_rng(1)
    words = ["the", "The", "river", "stone", "lamp", "7", "été", "x-y", "漢字", "_", "."] + [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(rng.choice(words, int(n)))) for i, n in enumerate(rng.integers(0, 40, 400))]
    docs += [(900 - i, "river stone") for i in range(50)] + [(1000, None), (1001, ""), (1002, "the " * 30000), (None, "stone"), (3, "stone"), (3, "stone")]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = lexical.search_documents(rows, items, k=20)
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, ITEMS, 20)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical.search_documents(docs, items).collect() == []
    nothing = lexical.search_documents(docs, items.limit(0))
    assert nothing.collect() == [] and nothing.columns == ["item_id", "rank", "id", "score"]


def test_tree_search_finds_every_best_cell():
    rng = np.random.default_rng(2)
    cells = rng.choice(12 * 3000, 9000, replace=False)
    impacts = rng.integers(1, 50, len(cells))
    tree = impact_tree.ImpactTree(cells // 3000, cells % 3000, impacts, 12, 3000)
    grid = np.zeros((12, 3000), "i8")
    grid[cells // 3000, cells % 3000] = impacts
    terms, weights = np.array([0, 5, 11]), np.array([1, 3, 2])
    scores = weights @ grid[terms]
    found, reached = tree.search(terms, weights, 10)
    least = np.sort(scores)[-10]
    assert sorted(found) == list(np.flatnonzero(scores >= least))
    assert list(reached) == sorted(scores[scores >= least], reverse=True)
