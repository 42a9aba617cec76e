"""Benchmark passages in training texts, found by winnowed fingerprints.

A fingerprint is the smallest hash of ``k`` words among ``w`` neighbouring
ones. Any passage of ``k + w - 1`` words holds at least one fingerprint, and
equal passages hold equal ones, so documents and items that share a passage
that long always share a fingerprint. Documents with a shared fingerprint are
then searched word by word, which extends each hit to the whole passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import join_rows, stage, words
from quarry.session import broadcast_if_small

WINDOW = 10  # words that a document must share with an item


def _over_neighbours(df: DataFrame, column: str, width: int, combine) -> DataFrame:
    """Replace an array by ``combine`` over every run of ``width`` neighbours.

    Doubling reaches the width in a few passes. Runs may overlap, so
    ``combine`` has to be determined by the run's elements alone.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        left = F.greatest(F.size(column) - step, F.lit(0))
        df = df.withColumn(column, F.zip_with(F.slice(column, 1, left), F.slice(column, step + 1, left), combine))
        covered += step
    return df


def _with_fingerprints(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``prints``: fingerprints of the array ``words`` that cover passages of each length."""
    found = []
    for length in lengths:
        k = 1 << max(0, (length + 1).bit_length() - 2)
        name = f"prints_{length}"
        df = df.withColumn(name, F.transform("words", lambda word: F.xxhash64(word)))
        df = _over_neighbours(df, name, k, lambda a, b: F.xxhash64(a, b))
        df = _over_neighbours(df, name, length - k + 1, lambda a, b: F.least(a, b))
        found.append(name)
    prints = F.array_distinct(F.concat(*found)) if found else F.array().cast("array<bigint>")
    return df.withColumn("prints", prints).drop(*found)


def _passages(length: Column) -> Column:
    """(start, passage, length) of every run of ``length`` words of the array ``words``."""
    starts = F.when(F.size("words") >= length, F.sequence(F.lit(1), F.size("words") - length + 1)).otherwise(F.array())
    return F.transform(starts, lambda i: F.struct(
        (i - 1).alias("start"), F.array_join(F.slice("words", i, length), " ").alias("passage"),
        length.alias("length")))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with benchmark items (``item_id``, ``text``).

    Returns a row per document row: ``doc_id``, ``text_key`` (hash of the
    text), ``n_words``, ``n_hit`` (words inside a shared passage) and ``items``
    (sorted ids of the items, as strings). A passage is ``window``
    consecutive words of an item, or a shorter item as a whole; case of A-Z
    and separators don't count. Null and empty texts have no words and match
    nothing. Null item ids count as the empty string.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                         words(F.col("text")).alias("words")).where("size(words) > 0")
    items = stage(items.withColumn("length", F.least(F.size("words"), F.lit(window))))
    # At most ``window`` different lengths.
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    passages = items.select("item_id", F.explode(_passages(F.col("length"))).alias("p")).select(
        "item_id", "p.length", "p.passage").distinct()
    item_prints = _with_fingerprints(items.select("words"), lengths).select(
        F.explode("prints").alias("print")).distinct()

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    scanned = _with_fingerprints(
        rows.select("doc_id", "text_key", words(F.col("text")).alias("words")), lengths)
    scanned = stage(scanned.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), "prints"))
    suspects = stage(scanned.select("doc_id", "text_key", F.explode("prints").alias("print"))
                     .join(broadcast_if_small(item_prints), "print", "left_semi")
                     .select("doc_id", "text_key").distinct())

    found = join_rows(rows, broadcast_if_small(suspects), "left_semi").select(
        "doc_id", "text_key", words(F.col("text")).alias("words"))
    runs = F.concat(*[_passages(F.lit(n)) for n in lengths or [window]])
    hits = (found.select("doc_id", "text_key", F.explode(runs).alias("p"))
            .select("doc_id", "text_key", "p.*")
            .join(broadcast_if_small(passages), ["passage", "length"])
            .groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                 F.array_sort(F.collect_set("item_id")).alias("items"))
            .select("doc_id", "text_key", "items", F.size(F.array_distinct(F.flatten(F.transform(
                "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))).alias("n_hit")))
    return join_rows(scanned, hits, "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without rows that share a passage with a benchmark item; all columns stay."""
    dirty = find_benchmark_passages(docs, items, window).where("n_hit > 0").select("doc_id", "text_key").distinct()
    return docs.join(dirty, docs.doc_id.eqNullSafe(dirty.doc_id)
                     & (F.xxhash64(docs.text) == dirty.text_key), "left_anti")
