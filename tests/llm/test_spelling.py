"""Spelling variants: every pair of a small vocabulary compared letter by letter."""

import random

import pytest

from hirescope.llm import spelling


def one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def grouped(words, factor):
    """``word -> (n, n_near, form, form_n, root)`` by comparing all words."""
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= factor * words[word]:
            form[word] = best
    found = {}
    for word in words:
        root = word
        while root in form:
            root = form[root]
        found[word] = (words[word], len(near[word]), form.get(word), words.get(form.get(word)),
                       root)
    return found


def made_up_words():
    """Made up: random misspellings of a few words, chains of them, and other scripts."""
    rng = random.Random(3)
    words = {"aaab": 5, "aab": 70, "ab": 900, "a": 20_000, "éa": 3, "語彙": 4, "語": 50, "😀a": 2}
    for stem in ("committee", "necessary", "straße", "Àéîõü"):
        for _ in range(120):
            word = stem
            for _ in range(rng.randrange(4)):
                i = rng.randrange(len(word))
                word = word[:i] + rng.choice(["", "e", "é", "s", word[i] * 2]) + word[i + 1:]
            words[word or "x"] = int(10 ** rng.uniform(0, 5))
    return words


@pytest.mark.parametrize("slice_words", [spelling.FILTER_WORDS, 150])
def test_matches_comparing_all_words(spark, monkeypatch, slice_words):
    monkeypatch.setattr(spelling, "FILTER_WORDS", slice_words)
    words = made_up_words()
    table = spark.createDataFrame([(w, n, "clash") for w, n in words.items()],
                                  "word string, n int, near string")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root)
             for r in spelling.spelling_variants(table).collect()}
    assert found == grouped(words, 10)


def test_words_of_texts(spark):
    long_text = "Déjà vu, " * 20_000
    docs = spark.createDataFrame(
        [(1, "Señor SEÑOR it's a señor"), (2, None), (None, ""), (3, long_text), (3, long_text)],
        "doc_id long, text string")
    runs = spelling.letter_runs(docs, least_letters=4)
    assert {tuple(r) for r in runs.distinct().collect()} == {
        (1, "señor"), (1, "seÑor"), (3, "déjà")}
    found = spelling.vocabulary(runs.select("run"), least_letters=5, least_count=2)
    assert [tuple(r) for r in found.collect()] == [("señor", 2)]


def test_an_empty_vocabulary(spark):
    assert spelling.spelling_variants(
        spark.createDataFrame([], "word string, n long")).count() == 0
