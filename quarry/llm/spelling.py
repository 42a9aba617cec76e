"""Spelling variants: words one letter apart, each pointed at the common form it is likely meant for.

Words are compared with a bit-sliced position index: for every position and
letter, one bit per word of the vocabulary says whether the word has that
letter there. Walking along a word, two sets of vocabulary words are kept as bits, those that
agree so far and those that differ by one letter so far; the index shifted by
one position follows words with an additional letter. Every step works on 64 words at once.

Two words one letter apart share their first or their last half, so the vocabulary is dealt
into cells by both halves and only words of one cell are compared. Crowded
cells are compared in blocks that spread over tasks.
"""

from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.encoding import batches
from quarry.llm.text import stage
from quarry.session import broadcast_if_small

LEAST_LETTERS, LEAST_COUNT = 7, 2
COMMON = 10  # a form occurs at least this many times as often as its variant
CELL_WORDS, BLOCK_WORDS = 2_000, 8_000
STEP_WORDS = 512  # words that are looked up at once
STEP_CHARS = 2_000_000  # characters whose words are counted at once

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of all runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case.

    Words with fewer letters or occurrences are left out. Null texts have no words.
    """
    letters = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_letters)

    def count(frames):
        for frame in frames:
            for a, b in batches(frame["text"], STEP_CHARS):
                # In Latin-1 every character is one byte; those that it lacks are no letters here.
                text = "\n".join(frame["text"].iloc[a:b]).encode("latin-1", "replace").translate(LOWER)
                found = Counter(letters.findall(text))
                if found:
                    yield pd.DataFrame({"word": [w.decode("latin-1") for w in found], "n": list(found.values())})

    return (docs.where("text is not null").select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words."""
    spare = -flags.shape[1] % 64
    return np.packbits(np.pad(flags, ((0, 0), (0, spare))), axis=1, bitorder="little").view("<u8")


def near_pairs(words: list[str], length: int, first_half: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of words one letter apart, where i has ``length`` letters and j as many or one more.

    Pairs of equal length come in both orders. With ``first_half`` only pairs with the same
    first ``length // 2`` letters are found, else only pairs without.
    """
    padded = "".join(w.ljust(length + 1, "\0") for w in words)
    letters = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(len(words), length + 1)
    longer = letters[:, length] != 0
    short = np.flatnonzero(~longer)
    longer = _bits(longer[None])
    alphabet, code = np.unique(letters, return_inverse=True)
    code = code.reshape(letters.shape)
    index = [None] * (length + 1)

    def at(position):
        if index[position] is None:
            index[position] = _bits(np.arange(len(alphabet))[:, None] == code[:, position])
        return index[position]

    found = []
    for start in range(0, len(short), STEP_WORDS):
        asked = short[start:start + STEP_WORDS]
        same = np.full((len(asked), longer.shape[1]), ~np.uint64(0))
        replaced, inserted = np.zeros_like(same), np.zeros_like(same)
        for i in range(length):
            letter = code[asked, i]
            here = at(i)[letter]
            inserted = (inserted | same) & at(i + 1)[letter]
            replaced = (replaced & here) | (same & ~here)
            same &= here
            if i + 1 == length // 2:
                half = same.copy()
            if len(short) <= STEP_WORDS:
                index[i] = None
        near = (replaced & ~longer | (inserted | same) & longer) & (half if first_half else ~half)
        row, column = np.nonzero(near)
        bit = np.unpackbits(near[row, column].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, offset = np.nonzero(bit)
        i, j = asked[row[which]], column[which] * 64 + offset
        found.append((i[j < len(words)], j[j < len(words)]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    """Number of near words within a cell, and the most frequent one, of each word that has any."""
    i, j = near_pairs(frame["word"].tolist(), int(frame["length"][0]), bool(frame["first_half"][0]))
    if frame["x"][0] != frame["y"][0]:
        block = frame["block"].to_numpy()
        i, j = i[block[i] != block[j]], j[block[i] != block[j]]
    size = frame["word"].str.len().to_numpy()
    back = size[i] != size[j]  # pairs of unequal length come once
    word, other = np.concatenate([i, j[back]]), np.concatenate([j, i[back]])
    order = np.lexsort((frame["word"].rank(method="dense").to_numpy()[other], -frame["n"].to_numpy()[other], word))
    word, other = word[order], other[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else word
    return pd.DataFrame({
        "word": frame["word"].to_numpy()[word[first]], "n_near": np.diff(np.append(first, len(word))),
        "near": frame["word"].to_numpy()[other[first]], "near_n": frame["n"].to_numpy()[other[first]]})


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many words are one letter apart, and the most frequent of them.

    ``words`` holds distinct words with their number ``n``. Of equally frequent near
    words the smallest in code-point order is given. Words without near words have no row.
    """
    size = F.length("word")
    roles = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where("length > 1")
    cells = broadcast_if_small(
        roles.groupBy("length").agg(F.ceil(F.count("*") / CELL_WORDS).alias("cells"),
                                    F.min(size).alias("shortest")).where("shortest = length").select("length", "cells"))
    half = F.expr("length div 2")
    dealt = (roles.join(cells, "length")
             .withColumn("first_half", F.explode(F.array(F.lit(True), F.lit(False))))
             .withColumn("cell", F.pmod(F.xxhash64(F.when(F.col("first_half"), F.substring("word", F.lit(1), half))
                                                   .otherwise(F.substring("word", -half, half))), "cells")))
    key = ["length", "first_half", "cell"]
    crowded = dealt.groupBy(key).agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (dealt.join(broadcast_if_small(crowded), key, "left")
              .withColumn("block", F.pmod(F.hash("word"), blocks))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .select(*key, F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block",
                      "word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (placed.groupBy(*key, "x", "y").applyInPandas(_compare, "word string, n_near long, near string, near_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of every word that has one lead."""
    roots = stage(forms.select("word", F.col("form").alias("root")))
    while True:
        # Each round doubles the number of steps taken.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of the texts with the form it is a variant of.

    Returns ``word``, ``form`` (the most frequent word one letter apart, if
    ``COMMON`` times as frequent), ``root`` (where the forms lead, the word itself without one), ``n``
    (occurrences), ``n_near`` (words one letter apart) and ``form_n``. Words are those of
    :func:`count_words`. Null and empty texts add none, repeated rows count again, and other columns are ignored.
    """
    words = stage(count_words(docs))
    near = near_words(words).withColumnRenamed("word", "of")
    is_form = F.col("near_n") >= COMMON * F.col("n")
    found = stage(words.join(near, words.word == near.of, "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
