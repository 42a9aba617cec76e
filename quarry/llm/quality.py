"""Text quality scores from boosted trees over document statistics.

Statistics come from one pass over the texts. Trees are grown on histograms
of binned statistics and stored as flat arrays, so scoring a batch of
documents is a few numpy lookups per tree level.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import NO_ID, id_or_lowest, stage

TRAINING_ROWS = 20_000  # labelled documents that the trees are fitted on at most
BINS, DEPTH, TREES, RATE, PENALTY = 64, 5, 60, 0.15, 1.0

STATISTICS = ["log_bytes", "upper", "lower", "digit", "blank", "feed", "stop", "comma", "mark", "beyond_ascii",
              "word_bytes", "distinct_words", "top_word", "distinct_lines", "line_words", "upper_words", "marked_words"]


def statistics(text: str) -> list[float]:
    """The numbers named by ``STATISTICS``: shares of bytes, words and lines; all 0 for an empty text."""
    data = text.encode()
    if not data:
        return [0.0] * len(STATISTICS)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    upper, lower, digit = seen[65:91].sum(), seen[97:123].sum(), seen[48:58].sum()
    stop, comma, beyond = seen[46], seen[44], seen[128:].sum()
    words, lines = text.split(), text.split("\n")
    counts, n = Counter(words), max(1, len(words))
    return [np.log(len(data)), upper, lower, digit, seen[32], seen[10], stop, comma,
            seen[33:127].sum() - upper - lower - digit - stop - comma, beyond,
            len(data) / n, len(counts) / n, max(counts.values(), default=0) / n,
            len(set(lines)) / len(lines), np.log(n / len(lines) + 1),
            sum(c for w, c in counts.items() if w.isupper() and len(w) > 1) / n,
            sum(c for w, c in counts.items() if not w.rstrip(".,;:!?").isalnum()) / n]


@dataclass
class Trees:
    """Complete trees of equal depth as arrays; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    cut: np.ndarray      # (trees, inner nodes); larger values go right
    leaf: np.ndarray     # (trees, leaves)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        rows, total = np.arange(len(values)), np.full(len(values), self.base)
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(values), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (values[rows, feature[node]] > cut[node])
            total += leaf[node - len(cut)]
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for 0/1 labels by Newton steps on histograms; without rows every score is 0.5."""
    inner, leaves = (1 << DEPTH) - 1, 1 << DEPTH
    positive = (labels.sum() + 1) / (len(labels) + 2)
    trees = Trees(float(np.log(positive / (1 - positive))), np.zeros((TREES, inner), np.int64),
                  np.full((TREES, inner), np.inf), np.zeros((TREES, leaves)))
    if len(set(labels.tolist())) < 2:
        return trees
    cuts = np.quantile(values, np.arange(1, BINS) / BINS, axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], values[:, f]) for f in range(values.shape[1])])
    total = np.full(len(labels), trees.base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight, node = labels - p, p * (1 - p), np.zeros(len(labels), np.int64)
        for level in range(DEPTH):
            first, count = (1 << level) - 1, 1 << level
            at = (node - first) * BINS
            # left[s][f, node, b]: sums over rows of the node with a bin up to b
            left = [np.stack([np.bincount(at + b, v, count * BINS).reshape(count, BINS) for b in binned]).cumsum(2)
                    for v in (slope, weight)]
            whole = [x[:, :, -1:] for x in left]
            gain = sum(s ** 2 / (w + PENALTY) for s, w in [left, [a - b for a, b in zip(whole, left)]])
            gain[:, :, -1] = (whole[0] ** 2 / (whole[1] + PENALTY))[:, :, 0] + 1e-9  # no split
            best = gain.transpose(1, 0, 2).reshape(count, -1).argmax(1)
            feature, b = best // BINS, best % BINS
            trees.feature[t, first:first + count] = feature
            trees.cut[t, first:first + count] = np.where(
                b < BINS - 1, cuts[np.minimum(b, BINS - 2), feature], np.inf)
            node = 2 * node + 1 + (binned[feature[node - first], np.arange(len(node))] > b[node - first])
        slot = node - inner
        trees.leaf[t] = RATE * np.bincount(slot, slope, leaves) / (np.bincount(slot, weight, leaves) + PENALTY)
        total += trees.leaf[t][slot]
    return trees


def document_statistics(docs: DataFrame) -> DataFrame:
    """``owner`` (the ``doc_id``), ``text_key`` and ``statistics`` of every row; null counts as empty."""
    def measure(frames):
        for frame in frames:
            yield frame[["owner", "text_key"]].assign(statistics=[statistics(t) for t in frame["text"]])

    return docs.select(id_or_lowest().alias("owner"), F.xxhash64("text").alias("text_key"),
                       F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        measure, "owner long, text_key long, statistics array<float>")


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Every row's ``doc_id``, ``text_key`` (hash of the text) and ``score`` from 0 to 1.

    Trees learn ``quality`` from ``labels`` (``doc_id``, ``quality``) of the
    documents at hand, from at most ``training_rows`` of them, picked by a hash
    of the id. Labels that are null or of unknown documents are left out. With
    one kind of label, or none, all documents get the same score. Only the text
    counts: equal texts have equal scores.
    """
    measured = stage(document_statistics(docs))
    known = labels.where("quality is not null").select(F.col("doc_id").alias("owner"), "quality")
    draw = F.shiftrightunsigned(F.xxhash64("owner"), 11) * F.lit(2.0 ** -53)
    labelled = stage(measured.join(known, "owner").select("statistics", "quality", draw.alias("draw")))
    # A sorted limit brings as many rows of every partition to the driver: keep the lowest hashes first,
    # with six deviations to spare.
    share = (training_rows + 6 * training_rows ** 0.5) / max(labelled.count(), 1)
    rows = labelled.where(F.col("draw") < share).orderBy("draw", "quality").limit(training_rows).toPandas()
    values = np.array(rows["statistics"].tolist(), np.float32).reshape(-1, len(STATISTICS))
    trees = fit(values, rows["quality"].to_numpy(np.float64))

    def score(frames):
        for frame in frames:
            values = np.array(frame["statistics"].tolist(), np.float32).reshape(-1, len(STATISTICS))
            yield pd.DataFrame({"owner": frame["owner"], "text_key": frame["text_key"], "score": trees.score(values)})

    return measured.mapInPandas(score, "owner long, text_key long, score double").select(
        F.nullif("owner", F.lit(NO_ID)).alias("doc_id"), "text_key", "score")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without rows that score below ``least``; all columns stay."""
    bad = score_quality(docs, labels).where(F.col("score") < least).select(
        F.col("doc_id").alias("bad_id"), "text_key").distinct()
    return docs.join(bad, docs.doc_id.eqNullSafe(bad.bad_id) & (F.xxhash64(docs.text) == bad.text_key), "left_anti")
