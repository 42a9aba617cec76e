"""Spelling variants against a comparison of all words, on made-up words."""

import random
from collections import Counter

import pytest

from quarry.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_pairs_within_a_cell():
    rng = random.Random(2)
    for _ in range(300):
        length, letters = rng.randint(2, 9), rng.choice(["ab", "abc", "abcé日"])
        words = list({"".join(rng.choice(letters) for _ in range(length + rng.randint(0, 1))) for _ in range(90)})
        got = []
        for first_half in (True, False):
            i, j = spelling.near_pairs(words, length, first_half)
            got += zip(i.tolist(), j.tolist())
            assert all((words[a][:length // 2] == words[b][:length // 2]) == first_half for a, b in zip(i, j))
        assert sorted(got) == [(i, j) for i, a in enumerate(words) for j, b in enumerate(words)
                               if len(a) == length and one_apart(a, b)]


@pytest.mark.parametrize("block", [8000, 20])
def test_variants_of_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)  # small blocks split crowded cells
    rng = random.Random(7)
    stems = ["".join(rng.choice("aeéstn") for _ in range(rng.randint(7, 9))) for _ in range(60)]
    texts = []
    for stem in stems:
        at = rng.randrange(len(stem))
        variants = [stem[:at] + stem[at + 1:], stem[:at] + "x" + stem[at:], stem[:at] + "x" + stem[at + 1:]]
        texts += [" ".join([stem.upper() if stem.isascii() else stem] * rng.choice([2, 20, 300]))]
        texts += [f"{v}, {v}; short 日本 {v}7" for v in variants]
    texts += [None, "", "short words", texts[0]]
    counts = Counter()
    for text in texts:
        word = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                word += c.lower() if c.isascii() else c
            elif word:
                counts[word], word = counts[word] + 1, ""
    n = {w: k for w, k in counts.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: best[w] if best[w] and n[best[w]] >= 10 * n[w] else None for w in n}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    got = {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(docs).collect()}
    assert got == {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    assert sum(root(w) != w for w in n) > 20


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).collect() == []
