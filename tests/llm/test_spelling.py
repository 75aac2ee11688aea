"""Spelling groups against a comparison of all pairs, on words made up for the tests."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pedalwork.llm import spelling


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _groups(counts, times=10):
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        if others:
            best = min(others, key=lambda v: (-counts[v], v))
            if counts[best] >= times * counts[word]:
                forms[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.add((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return rows


@pytest.mark.parametrize("letters", ["ab", "abcdefé"])
def test_groups_match_all_pairs(spark, letters, monkeypatch):
    monkeypatch.setattr(spelling, "GRAM_SHARE", 20)
    rng = random.Random(len(letters))
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(7, 12)))
        counts[word] = rng.choice([1, 30, 400, 5000])
        for _ in range(3):
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(["", letters[0], letters[-1] + word[place]]) + word[place + 1 :]
            if len(word) >= 7:
                counts.setdefault(word, rng.choice([1, 2, 30, 300]))
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
    found = [tuple(r) for r in spelling.spelling_groups(words).collect()]
    assert len(found) == len(counts)
    assert set(found) == _groups(counts)


def test_words_of_whole_texts(spark):
    texts = ["Abcdefg ABCDEFG, abcdefgÉ short", None, "", "x1abcdefgh " * 3000, "abcdefg"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    assert {tuple(r) for r in spelling.corpus_words(docs).collect()} == {("abcdefg", 3), ("abcdefgÉ", 1), ("abcdefgh", 3000)}
    expected = Counter()
    for i, text in enumerate(texts):
        for word in "".join(c.lower() if c.isascii() else c for c in text or "").replace(",", "").replace("x1", "").split():
            checksum = zlib.crc32(f"{i}:{word}".encode())
            place = checksum % len(word)
            expected[word[:place] + word[place + 1 :] if checksum % 2 == 0 else word] += 1
    lost = {r.word: r.n for r in spelling.corpus_words(docs, 7, lost_letter_every=2).collect()}
    assert lost == {word: n for word, n in expected.items() if len(word) >= 7}


def test_no_words(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_groups(none).count() == 0
    alone = none.union(spark.range(1).select(F.lit("abcdefgh"), F.lit(3)))
    assert tuple(spelling.spelling_groups(alone).first()) == ("abcdefgh", None, "abcdefgh", 3, 0, None)
