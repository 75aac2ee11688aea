"""Ranked search against a plain scoring of every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from pedalwork.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _ranked(texts, items, top):
    held = [Counter(_terms(text)) for text in texts]
    sizes = [sum(terms.values()) for terms in held]
    n_docs, n_terms = sum(map(bool, sizes)), sum(sizes)
    rows = set()
    for item, query in items:
        scores = []
        for doc_id, (terms, size) in enumerate(zip(held, sizes, strict=True)):
            score = 0
            for term in set(_terms(query)):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in h for h in held) + 1)))
                spread = 50 + 50 * size * n_docs // n_terms
                score += weight * (1000000000 * terms[term] // (1000 * terms[term] + 20 * spread))
            if score:
                scores.append((-score, doc_id))
        rows |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["River", "stone", "é", "Éa", "x1", "7", "bird", "漢字", *(f"w{i}" for i in range(60))]
    ends = [" ", ", ", "\n", "-", "\x7f"]
    made = ["".join(rng.choice(words[: rng.randint(5, 68)]) + rng.choice(ends) for _ in range(rng.choice([3, 40, 300]))) for _ in range(150)]
    return [*made, None, "", "...", "river " * 3000, "r" * 70_000, made[0], made[0], "RIVER stone"]


@pytest.mark.parametrize("settings", [{}, {"BLOCK_DOCS": 8, "MOST_SLICES": 64, "ITEMS_AT_ONCE": 2, "_SLICE_BYTES": 50, "BLOCK_BYTES": 5000}])
def test_search_matches_plain_scoring(spark, texts, settings, monkeypatch):
    for name, value in settings.items():
        monkeypatch.setattr(ranked_search, name, value)
    items = [(1, "River stone w3 w3"), (2, "bird é 漢字 w50 w51 w52"), (3, "unknown words"), (4, ""), (5, "r" * 70_000), (None, "river"), (6, None)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item long").repartition(3)
    found = ranked_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), top=10).collect()
    expected = _ranked(texts, [i for i in items if i[0]], 10)
    assert {tuple(r) for r in found} == expected
    assert len(found) == len(expected)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
