"""Spelling variants against brute force on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from tickvault.llm.spelling import spelling_variants, word_counts

WORDS = "word string, n long, form string"


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1 :] if len(a) < len(b) else a[at + 1 :] == b[at + 1 :]


def _expected(counts: dict[str, int], times: int) -> list[tuple]:
    near = {word: [other for other in counts if _near(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        top = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = top if top is not None and counts[top] >= times * counts[word] else None
    rows = []
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, form, root, counts[word], len(near[word]), counts[form] if form else None))
    return sorted(rows, key=repr)


def _words() -> dict[str, int]:
    chance = random.Random(4)
    letters = "abeéÀ×ÿ"
    counts = {"": 3, "a": 40, "ab": 9, "ba": 8, "𝒳bc": 2, "abc": 70, "long" * 5000: 5, "long" * 5000 + "x": 1}
    for _ in range(150):
        word = "".join(chance.choice(letters) for _ in range(chance.randrange(3, 9)))
        counts[word] = chance.choice([1, 5, 25, 125, 126, 700, 4000])
        for _ in range(3):
            at = chance.randrange(len(word))
            word = word[:at] + chance.choice(["", chance.choice(letters), chance.choice(letters) + word[at]]) + word[at + 1 :]
            counts.setdefault(word, chance.choice([1, 5, 25, 125, 625]))
    return counts


def test_variants_equal_brute_force(spark):
    counts = _words()
    rows = [(word, n - 1, "clash") for word, n in counts.items()] + [(word, 1, None) for word in counts]
    found = spelling_variants(spark.createDataFrame([*rows, (None, 4, "clash")], WORDS)).collect()
    expected = _expected(counts, 5)
    assert sorted(map(tuple, found), key=repr) == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], WORDS)).count() == 0


def test_words_of_texts(spark):
    texts = ["Été ÉTÉ été's straße_Straße9STRASSE", "a×b÷c ŒUVRE naïve", None, "", "x " * 50000, "Straße"]
    docs = spark.createDataFrame([(text, "clash") for text in texts], "text string, word string")
    runs = ["Été", "ÉtÉ", "été", "s", "straße", "straße", "strasse", "a×b÷c", "uvre", "naïve", "straße"] + ["x"] * 50000
    found = {row.word: row.n for row in word_counts(docs, 1, 1).collect()}
    assert found == dict(Counter(runs))
    assert {row.word for row in word_counts(docs, 6, 2).collect()} == {"straße"}
