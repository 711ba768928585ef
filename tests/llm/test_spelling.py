"""Spelling variants equal a comparison of all pairs of words; the texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from tidemark.llm.spelling import Acceptor, near_words, spelling_variants


def edits(word, letters):
    """All texts one edit away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + c + b for a, b in cuts for c in letters} | {a + b[1:] for a, b in cuts if b} | {
        a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


def test_composition_equals_brute_force():
    random.seed(1)
    for _ in range(200):
        words = sorted({"".join(random.choices("ab", k=random.randint(0, 6))) for _ in range(random.randint(0, 30))})
        found = [frozenset(p) for p in Acceptor(words).one_edit_apart()]
        assert len(found) == len(set(found))
        assert set(found) == {frozenset((a, b)) for a in words for b in edits(a, "ab") & set(words)}
    assert list(Acceptor(["x" * 50_000, "x" * 50_001, "y"]).one_edit_apart()) == [("x" * 50_001, "x" * 50_000)]


@pytest.mark.parametrize("most", [3, 20_000])
def test_split_groups_lose_no_pair(spark, most):
    random.seed(2)
    words = {"same" + "".join(random.choices("abcé", k=random.randint(3, 7))) for _ in range(400)} | {
        "".join(random.choices("ab", k=random.randint(3, 5))) + "ending" for _ in range(60)}
    found = near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long"), most=most).collect()
    assert Counter((r.word, r.near, r.near_n) for r in found) == Counter(
        (a, b, len(b)) for a in words for b in edits(a, "abcdefghijklmnopqrstuvwxyzé") & words)


def test_variants(spark):
    random.seed(4)
    base = ["Variante", "sentence", "Straßen", "señorita", "x÷yzabcd", "training"]
    texts = [None, "", "short words only", "training " * 500, "trainings " * 40, "trainingst trainingst"]
    for _ in range(400):
        word = random.choice(base)
        at = random.randrange(len(word))
        texts.append(f"{word}, {word[:at] + random.choice(['', 'x', 'É']) + word[at + (random.random() < .5):]} 1{word}2")
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-z\xc0-\xff]+", (t or "").translate(lower)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n > 1}
    letters = {c for w in counts for c in w}
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = sorted(edits(w, letters) & counts.keys(), key=lambda o: (-counts[o], o))
        form[w] = near[w][0] if near[w] and counts[near[w][0]] >= 10 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[form[w]] for w in counts if form[w])  # a chain of forms
    assert spelling_variants(docs.limit(0)).count() == 0
