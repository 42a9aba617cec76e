"""Repeated stretches against a search of all lags, on short made-up word lists."""

import random

import numpy as np

from quarry.llm.repeats import find_runs, repeated_stretches


def runs_of_all_lags(words):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            end = start
            while end + lag < len(words) and words[end] == words[end + lag]:
                end += 1
            if end > start and end + lag - start >= max(12, 2 * lag):
                found.setdefault((start, end + lag), lag)
            start = max(end, start + 1)
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def made_up_words(rng):
    letters, words = rng.choice([1, 2, 2, 3]), []
    while len(words) < rng.choice([0, 11, 40, 120]):
        words += [rng.randrange(letters) for _ in range(rng.randint(1, 15))] * rng.randint(1, 5)
    return words


def test_all_runs_are_found():
    rng = random.Random(5)
    total = 0
    for _ in range(4000):
        words = made_up_words(rng)
        want = runs_of_all_lags(words)
        total += len(want)
        assert find_runs(np.array(words, np.int64)) == want, words
    assert total > 2000


def test_long_repetitions_take_few_steps():
    assert find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    assert find_runs(np.tile(np.arange(1000), 300)) == [(0, 300_000, 1000)]


def test_rows_with_odd_texts(spark):
    # All texts are made up.
    song = "la la la la la la la la la la la la end"
    docs = spark.createDataFrame(
        [(1, song, 9), (1, song, 9), (None, "a b c " * 5, 9), (3, None, 9), (4, "", 9), (5, "x\x85y z", 9),
         (6, "word " * 200_000, 9)], "doc_id long, text string, runs int")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in repeated_stretches(docs).collect()), key=repr)
    assert got == sorted([
        (1, [(0, 12, 1)], "la end"), (1, [(0, 12, 1)], "la end"), (None, [(0, 15, 3)], "a b c"), (3, [], ""),
        (4, [], ""), (5, [], "x\x85y z"), (6, [(0, 200_000, 1)], "word")], key=repr)
    assert repeated_stretches(docs.limit(0)).collect() == []
