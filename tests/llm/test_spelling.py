"""Near words and spelling variants against brute force on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from punctuality.llm.spelling import group_variants, near_words, one_edit_away, word_counts


def edits(word: str, letters: str) -> set[str]:
    """Every string that is one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return found - {word}


@pytest.fixture(scope="module")
def vocabulary() -> dict[str, int]:
    """Made-up words over few letters, so that many are near, with ties, very short and very long ones."""
    make = random.Random(11)
    words = {"".join(make.choices("abé", k=make.randrange(1, 9))) for _ in range(1500)} | {"a" * 3000, "a" * 3001, "a" * 1500 + "b" + "a" * 1499}
    return {word: make.choice([3, 5, 10, 10, 50, 400]) for word in sorted(words)}


def expected(vocabulary: dict[str, int]) -> dict[str, tuple]:
    near = {w: sorted((-vocabulary[x], x) for x in edits(w, "abé") if x in vocabulary) for w in vocabulary}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n else None for w, n in vocabulary.items()}
    out = {}
    for word, n in vocabulary.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, n, len(near[word]), vocabulary[form[word]] if form[word] else None)
    return out


def test_variants_match_brute_force(spark, vocabulary):
    words = spark.createDataFrame([(word, n, "x") for word, n in vocabulary.items()], "word string, n long, form string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(words).collect()}
    assert got == expected(vocabulary)


def test_crowded_lists_are_divided_without_loss(spark, vocabulary):
    words = spark.createDataFrame(list(vocabulary.items()), "word string, n long").repartition(5)
    rows = lambda limit: sorted(map(tuple, near_words(words, limit).collect()))
    assert rows(10) == rows(100_000)


def test_scan_finds_what_one_edit_gives():
    make = random.Random(2)
    words = sorted({"".join(make.choices("abc", k=make.randrange(0, 7))) for _ in range(600)})
    shared = [0] + [next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))) for a, b in zip(words, words[1:])]
    for word in words + ["", "abcabcabc"]:
        assert [words[i] for i in one_edit_away(word, words, shared)] == sorted(edits(word, "abc") & set(words))


def test_words_of_texts_are_counted(spark):
    texts = [None, "", "1 2 3", "Straße STRAßE,straße xÉCOLE xÉcole xécole", "long" * 50_000, "fourłfive sixes sixes-sixes_sixes"]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, n int")
    counts = Counter({"straße": 3, "xÉcole": 2, "xécole": 1, "long" * 50_000: 1, "sixes": 4})
    assert {r.word: r.n for r in word_counts(docs, least=1).collect()} == counts
    assert {r.word: r.n for r in word_counts(docs).collect()} == {"straße": 3, "sixes": 4}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "word string, n long")
    assert group_variants(none).collect() == []
    assert word_counts(spark.createDataFrame([], "text string")).collect() == []
    assert group_variants(spark.createDataFrame([(None, 5), ("alone", 5)], none.schema)).collect() == [("alone", None, "alone", 5, 0, None)]
