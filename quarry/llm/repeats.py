"""Repeated stretches inside a document: the same few words over and over.

A run is a stretch of words in which words ``q`` apart are identical, with
``q`` its smallest period, at least ``LEAST_WORDS`` words and two whole periods
long, and as long as its neighbours allow. On the diagonal of lag ``q`` such a
run matches at least half its length, so two equal k-grams lie ``q`` apart
for a ``k`` that the lag alone determines. These seeds are enumerated per document
and extended along their diagonal. How far each lag has been covered is noted, so
no stretch is extended twice.

Occurrences of a k-gram that follow one another by a short step form a chain
inside one run. Between two chains every lag is seeded once, so a word repeated
a hundred thousand times costs one extension, not one per pair of places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.encoding import batches
from quarry.llm.text import NO_ID, id_or_lowest

LEAST_WORDS = 12
SEED = LEAST_WORDS // 2  # words that match on the diagonal of any run, at least


def _names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number per distinct pair of numbers; equal pairs get equal numbers."""
    return np.unique(left * (right.max(initial=0) + 1) + right, return_inverse=True)[1]


def _seeds(names: np.ndarray, k: int, lowest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags of equal k-grams that lie ``lowest`` to 2k - 1 words apart, one of each lag between two chains."""
    place = np.argsort(names, kind="stable")
    name, gap = names[place], np.diff(place)
    linked = (name[1:] == name[:-1]) & (gap <= k // 2)
    first = np.flatnonzero(np.append(True, ~linked))
    last = np.append(first[1:], len(place)) - 1
    step = np.where(last > first, np.append(gap, 0)[first], 0)
    name, first, last = name[first], place[first], place[last]
    inside = step >= lowest
    places, lags = [first[inside]], [step[inside]]
    for apart in range(1, len(name)):
        a = np.flatnonzero((name[:-apart] == name[apart:]) & (first[apart:] - last[:-apart] < 2 * k))
        if not len(a):
            break
        b = a + apart
        by = np.maximum(np.maximum(step[a], step[b]), 1)
        low, high = first[b] - last[a], np.minimum(last[b] - first[a], 2 * k - 1)
        low += np.maximum(-(-(lowest - low) // by), 0) * by
        n = np.maximum((high - low) // by + 1, 0)
        lag = np.repeat(low, n) + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * np.repeat(by, n)
        places.append(np.maximum(np.repeat(first[a], n), np.repeat(first[b], n) - lag))
        lags.append(lag)
    return np.concatenate(places), np.concatenate(lags)


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """Number of equal items at the start of two arrays."""
    most, done, step = min(len(left), len(right)), 0, 32
    while done < most:
        differ = left[done:done + step][:most - done] != right[done:done + step][:most - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 2
    return most


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in an array of word numbers, by start, then period."""
    found: dict[tuple[int, int], int] = {}
    words = np.asarray(words, np.int64)
    if len(words) < LEAST_WORDS:
        return []
    pairs = _names(words[:-1], words[1:])
    threes = _names(pairs[:-1], words[2:])
    names, k, lowest = _names(threes[:-3], threes[3:]), SEED, 1
    while True:
        places, lags = _seeds(names, k, lowest)
        covered: dict[int, int] = {}
        order = np.lexsort((places, lags))
        for place, lag in zip(places[order].tolist(), lags[order].tolist()):
            if place < covered.get(lag, 0):
                continue
            start = place - _agreement(words[:place][::-1], words[lag:place + lag][::-1])
            end = place + _agreement(words[place:], words[place + lag:])
            covered[lag] = end
            if end - start >= max(lag, LEAST_WORDS - lag):
                # Multiples of a period give the same stretch.
                found[start, end + lag] = min(lag, found.get((start, end + lag), lag))
        lowest = 2 * k
        if 2 * lowest > len(words) or names.max() + 1 == len(names):
            break
        names = _names(names[:-k], names[k:])
        k *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _may_repeat(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which texts hold some run of ``SEED`` words twice; judged by hashes, so never falsely denied."""
    n = len(words) - SEED + 1
    if n < 2:
        return np.zeros(len(ends), bool)
    text = np.searchsorted(ends, np.arange(len(words)), side="right")
    mixed = text[:n].astype(np.uint64)
    for i in range(SEED):
        mixed = (mixed ^ words[i:i + n].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    inside = text[:n] == text[SEED - 1:]
    order = np.argsort(mixed[inside])
    mixed, text = mixed[inside][order], text[:n][inside][order]
    repeated = np.zeros(len(ends), bool)
    repeated[text[1:][mixed[1:] == mixed[:-1]]] = True
    return repeated


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Every row's repeated stretches and its text without the repetitions.

    Returns ``doc_id``, ``runs`` (array of ``start``, ``length`` and ``period`` in
    words from 0, by start, then period) and ``text`` (the words joined by one blank, where
    each run keeps its first period only). Words are parted by ASCII white space. Null and empty texts
    have no runs and an empty text; repeated rows and ids each return a row;
    other columns are ignored. A text is looked at as a whole in one task.
    """
    def search(frames):
        for whole in frames:
            for a, b in batches(whole["text"]):
                frame = whole.iloc[a:b]
                split = [t.encode().split() for t in frame["text"]]
                ends = np.cumsum([len(s) for s in split])
                flat = np.empty(ends[-1], object)
                flat[:] = [w for s in split for w in s]
                number = pd.factorize(flat)[0]
                runs, texts = [], []
                for words, end, repeats in zip(split, ends, _may_repeat(number, ends)):
                    found = find_runs(number[end - len(words):end]) if repeats else []
                    if found:
                        keep = np.ones(len(words), bool)
                        for start, length, period in found:
                            keep[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep)]
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                    texts.append(b" ".join(words).decode())
                yield pd.DataFrame({"owner": frame["owner"], "runs": runs, "text": texts})

    rows = docs.select(id_or_lowest().alias("owner"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(
        search, "owner long, runs array<struct<start: long, length: long, period: long>>, text string"
    ).select(F.nullif("owner", F.lit(NO_ID)).alias("doc_id"), "runs", "text")
