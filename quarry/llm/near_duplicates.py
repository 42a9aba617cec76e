"""Documents that share most of their word n-grams, found by MinHash banding.

Documents whose min-hash signatures agree in a whole band are candidates. All
bands have the same length, the longest with which a pair at the threshold
agrees in some band with the target probability. Candidate groups are then compared
exactly, text by text. Documents with the same n-grams are compared once, and
large groups are compared in blocks that spread over tasks and report counts,
never a row per pair.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import NO_ID, SEPARATORS, id_or_lowest, stage
from quarry.operators.graph import connected_components

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.999
BANDS, LONGEST_BAND = 16, 8
BLOCK_DOCS, BLOCK_CHARS = 400, 4_000_000  # texts of a group that are compared in one step

TO_BLANKS = bytes(32 if chr(c) in SEPARATORS else c for c in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


def band_length(similarity: float, recall: float) -> int:
    """Longest band with which a pair of this similarity agrees in one of them with probability ``recall``."""
    length = LONGEST_BAND
    while length > 1 and 1 - (1 - similarity ** length) ** BANDS < recall:
        length -= 1
    return length


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run."""
    found = text.encode().lower().translate(TO_BLANKS).split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, object), categorize=False)
    words = min(words, len(hashes))
    runs = np.zeros(len(hashes) - words + 1, np.uint64)
    for i in range(words):
        runs = (runs ^ hashes[i:i + len(runs)]) * MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def bands(runs: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` min-hashes in each band."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, BANDS * length, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(BANDS * length, (1 << 64) - 1, np.uint64)
    for start in range(0, len(runs), 1024):
        part = runs[start:start + 1024, None] * factors
        least = np.minimum(least, (part ^ part >> np.uint64(32)).min(0))
    folded = np.zeros(BANDS, np.uint64)
    for column in least.reshape(BANDS, length).T:
        folded = (folded ^ column) * MIX
        folded ^= folded >> np.uint64(31)
    return folded.view(np.int64)


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``similarity``, as a boolean matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only values that two sets share add to an overlap.
    shared = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        held = np.zeros((len(sets), int(column[b - 1]) - start + 1), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        overlap += held @ held.T
    sizes = np.array([len(s) for s in sets], np.float32)
    # Whole numbers up to 2**24 are exact, and so is this comparison up to rounding of the threshold.
    union = sizes[:, None] + sizes - overlap
    found = overlap.astype(np.float64) >= similarity * union - 1e-9
    np.fill_diagonal(found, False)
    return found


def _compare(frame: pd.DataFrame, words: int, similarity: float) -> pd.DataFrame:
    """Links within one block, or between two, of a candidate group: how many each text has, and one root each."""
    frame = frame.drop_duplicates("name", ignore_index=True)
    found = linked([shingles(t, words) for t in frame["text"]], similarity)
    if frame["x"][0] != frame["y"][0]:
        found &= frame["block"].to_numpy()[:, None] != frame["block"].to_numpy()
    root = np.full(len(frame), -1)
    for i in range(len(frame)):
        if root[i] < 0:
            root[i], todo = i, [i]
            while todo:
                near = np.flatnonzero(found[todo.pop()] & (root < 0))
                root[near] = i
                todo += near.tolist()
    return pd.DataFrame({"key": frame["key"], "root": frame["key"].to_numpy()[root], "links": found.sum(1)})


def similar_documents(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                      recall: float = RECALL) -> DataFrame:
    """Every row with its class of similar documents.

    Returns ``doc_id``, ``text_key`` (hash of the text), ``class_key`` (the same
    for all that links connect, and for no others), ``class_id`` (their smallest
    ``doc_id``; classes share it where ids are null or repeat), ``n_links`` (how
    many other n-gram sets are at least ``similarity`` alike; copies count once)
    and ``n_copies`` (rows with the row's own n-gram set, itself included).
    Words ignore the case of A-Z and separators. A text shorter than ``words`` words is one n-gram;
    null, empty and wordless texts are copies of one another. A pair at the
    threshold is found with probability ``recall``, closer ones more surely.
    """
    length = band_length(similarity, recall)

    def sketch(frames):
        for frame in frames:
            runs = [shingles(t, words) for t in frame["text"]]
            yield frame[["owner", "text_key", "chars"]].assign(
                key=[hashlib.blake2b(r.tobytes(), digest_size=16).digest() for r in runs],
                bands=[bands(r, length) if len(r) else None for r in runs])

    texts = docs.select(id_or_lowest().alias("owner"), F.xxhash64("text").alias("text_key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = stage(texts.withColumn("chars", F.length("text")).mapInPandas(
        sketch, "owner long, text_key long, chars long, key binary, bands array<long>"))
    classes = stage(rows.groupBy("key").agg(
        F.min(F.struct("owner", "text_key", "chars")).alias("one"), F.count("*").alias("n_copies"),
        F.min("bands").alias("bands")))

    # Every member of a bucket is tied to the bucket's smallest key.
    members = classes.select("key", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("band", "bucket").agg(F.min("key").alias("root"), F.max("key").alias("last"))
    ties = members.join(buckets.where("root < last"), ["band", "bucket"]).where("key > root").select(
        F.col("root").alias("src"), F.col("key").alias("dst"))
    groups = stage(connected_components(ties).select(F.col("vertex").alias("key"), F.col("component").alias("grp")))

    candidates = stage(groups.join(classes, "key").select("key", "grp", "one.*"))
    blocks = candidates.groupBy("grp").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("chars") / BLOCK_CHARS)).alias("blocks"))
    placed = (candidates.join(blocks, "grp").withColumn("block", F.expr("pmod(xxhash64(key), blocks)"))
              .join(texts, ["owner", "text_key"])
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("grp", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block",
                      "key", F.hex("key").alias("name"), "text"))
    compared = stage(placed.groupBy("grp", "x", "y").applyInPandas(
        lambda frame: _compare(frame, words, similarity), "key binary, root binary, links long"))

    links = compared.groupBy("key").agg(F.sum("links").alias("n_links"))
    joined = connected_components(compared.select(F.col("root").alias("src"), F.col("key").alias("dst")))
    found = stage(classes.join(links, "key", "left").join(joined.withColumnRenamed("vertex", "key"), "key", "left")
                  .select("key", F.col("one.owner").alias("first"), "n_copies",
                          F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                          F.coalesce("component", "key").alias("component")))
    smallest = found.groupBy("component").agg(F.min("first").alias("class_id"))
    return rows.select("owner", "text_key", "key").join(found.join(smallest, "component"), "key").select(
        F.nullif("owner", F.lit(NO_ID)).alias("doc_id"), "text_key", F.hex("component").alias("class_key"),
        F.nullif("class_id", F.lit(NO_ID)).alias("class_id"), "n_links", "n_copies")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of similar documents, that of the smallest id; all columns stay.

    Rows that repeat this id within the class leave one, too.
    """
    classes = similar_documents(docs)
    kept = classes.groupBy("class_key").agg(F.min(F.struct(id_or_lowest().alias("owner"), "text_key")).alias("one"))
    kept = kept.select("one.owner", F.col("one.text_key").alias("kept_key"))
    only = docs.join(kept, (id_or_lowest() == kept.owner) & (F.xxhash64(docs.text) == kept.kept_key)).select(docs["*"])
    return only.dropDuplicates(["doc_id", "text"])
