"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from salesmart.llm import spelling
from salesmart.llm.spelling import count_words, spelling_forms


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def _brute_force(counts):
    forms, near = {}, {}
    for word, n in counts.items():
        around = sorted((-counts[w], w) for w in counts if _near(word, w))
        near[word] = len(around)
        forms[word] = around[0][1] if around and -around[0][0] >= 5 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return rows


def test_forms_are_those_of_all_pairs(spark):
    rng = random.Random(2)
    base = ["aabbcc", "letter", "étages", "address", "bookkeeper"]
    words = set(base)
    for _ in range(3):
        for word in sorted(words):
            for _ in range(6):
                i, letter = rng.randrange(len(word)), rng.choice("abekrté")
                words.add(rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:],
                                      word[:i] + letter + word[i + 1:]]))
    counts = {w: rng.choice([5, 6, 25, 30, 150, 800, 5000]) for w in words}
    got = spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(got) == len(counts)
    assert {tuple(r) for r in got} == _brute_force(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Letter, LETTER! let_ter letter1letter", "ÉTAGES étages " * 3, None, "", "short", "x" * 50_000,
             "letters " * 40_000]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    want = Counter(w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
                   for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{6,}", t or ""))
    assert {r.word: r.n for r in count_words(docs, min_count=1).collect()} == want
    assert {r.word for r in count_words(docs, min_count=5).collect()} == {w for w, n in want.items() if n >= 5}


def test_no_words_and_a_ratio_that_could_circle(spark):
    none = spark.createDataFrame([], "text string")
    assert spelling_forms(count_words(none)).count() == 0
    with pytest.raises(ValueError):
        spelling_forms(count_words(none), ratio=1)


def test_no_table_of_words_is_held_in_memory(spark, monkeypatch):
    plans = []

    def planned(df, purpose, write=spelling.stored):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, purpose)

    monkeypatch.setattr(spelling, "stored", planned)
    words = spark.createDataFrame([("letter", 50), ("leter", 5), ("lettér", 5)], "word string, n bigint")
    planned(spelling_forms(words), "forms")
    assert "SortMergeJoin" in "".join(plans) and "Broadcast" not in "".join(plans)
