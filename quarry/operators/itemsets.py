"""Frequent itemsets over baskets: Apriori, SON and FP-growth on Spark.

A basket is a key (one or more columns) with a sorted array of distinct
items and the number of source lines behind it. Itemsets are sorted string
arrays with an absolute ``support`` (number of baskets containing them).

Every operator takes ``by``: extra key columns that split the mining into
independent groups (months, shards). Thresholds may differ per group; pass
them as a frame of ``by`` columns plus ``min_support``.

Scale notes. Sets are counted on bitmaps: baskets are numbered in blocks of
``BLOCK``, every item has one bit per basket of a block, and the support of a set is the number
of bits that its items share. A hot item (a carrier bag on a tenth of the
lines) has as many bitmaps as any other, and work grows with the blocks, not with
the pairs of items in every basket. The tables of a level are written, so the loop neither
grows the plan nor depends on old stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.ordering import dense_rank_index
from quarry.session import Scratch, broadcast_if_small, cut_lineage

BLOCK = 1024  # baskets in a block
WORDS = [f"w{i}" for i in range(BLOCK // 64)]
BLOCKS_AT_ONCE = 8  # blocks in which a task looks for candidates, on average


def support_threshold(n_baskets: int, floor: int = 8, divisor: int = 100) -> int:
    """Absolute support: max(floor, ceil(n_baskets / divisor))."""
    return max(floor, -(-int(n_baskets) // divisor))


def support_threshold_col(n_baskets: Column, floor: int = 8, divisor: int = 100) -> Column:
    """Column form of :func:`support_threshold`, for per-group thresholds."""
    return F.greatest(F.lit(floor), F.ceil(n_baskets / F.lit(divisor))).cast("long")


def build_baskets(lines: DataFrame, keys: Sequence[str], item: str) -> DataFrame:
    """One basket per key: sorted distinct items and the number of lines.

    Repeated lines count in ``n_lines``; an item on several lines is one item.
    """
    keys = list(keys)
    return (lines.groupBy(*keys)
            .agg(F.array_sort(F.collect_set(item)).alias("items"),
                 F.count(F.lit(1)).alias("n_lines")))


def filter_baskets(baskets: DataFrame, more_than: int) -> DataFrame:
    """Keep baskets with strictly more than ``more_than`` lines (repeats count)."""
    return baskets.where(F.col("n_lines") > more_than)


def _thresholds(baskets: DataFrame, by: Sequence[str], min_support) -> DataFrame | None:
    """Normalize a threshold to a small frame keyed by ``by``, or None for a constant."""
    if isinstance(min_support, DataFrame):
        return min_support.select(*by, F.col("min_support").cast("long"))
    return None


def _with_threshold(df: DataFrame, by: Sequence[str], min_support) -> DataFrame:
    thr = _thresholds(df, by, min_support)
    if thr is None:
        return df.withColumn("min_support", F.lit(int(min_support)).cast("long"))
    # One row per group (months, shards): broadcast once its size is checked.
    return df.join(broadcast_if_small(thr), list(by), "inner")


def frequent_items(baskets: DataFrame, min_support, by: Sequence[str] = ()) -> DataFrame:
    """(by..., item, support) for items in at least ``min_support`` baskets."""
    by = list(by)
    counts = (baskets.select(*by, F.explode("items").alias("item"))
              .groupBy(*by, "item").agg(F.count(F.lit(1)).alias("support")))
    return (_with_threshold(counts, by, min_support)
            .where(F.col("support") >= F.col("min_support"))
            .drop("min_support"))


def extend_itemsets(level: DataFrame, by: Sequence[str] = (), prune: bool = False) -> DataFrame:
    """Distinct size-k unions of two size-(k-1) itemsets of ``level``.

    Two (k-1)-sets whose union has k items share exactly k-2 items, so the
    sets are joined on each leave-one-out subset. With ``prune`` a candidate
    is kept only when all its (k-1)-subsets are in ``level`` (Apriori rule).
    """
    by = list(by)
    keyed = level.select(
        *by, "items",
        F.posexplode("items").alias("pos", "dropped"))
    keyed = keyed.select(
        *by, "dropped",
        F.filter("items", lambda x, i: i != F.col("pos")).alias("rest"))
    left = keyed.alias("l")
    right = keyed.alias("r")
    cond = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in by]
    cond += [F.col("l.rest") == F.col("r.rest"), F.col("l.dropped") < F.col("r.dropped")]
    cands = (left.join(right, cond, "inner")
             .select(*[F.col(f"l.{c}").alias(c) for c in by],
                     F.array_sort(F.concat(F.col("l.rest"),
                                           F.array(F.col("l.dropped"), F.col("r.dropped"))))
                     .alias("items"))
             .distinct())
    if not prune:
        return cands
    subsets = (cands.select(*by, "items", F.posexplode("items").alias("pos", "x"))
               .select(*by, "items",
                       F.filter("items", lambda x, i: i != F.col("pos")).alias("sub")))
    known = level.select(*by, F.col("items").alias("sub"), F.lit(1).alias("hit"))
    k = F.size("items")
    return (subsets.join(known, [*by, "sub"], "left")
            .groupBy(*by, "items")
            .agg(F.count("hit").alias("n_hit"))
            .where(F.col("n_hit") == k)
            .select(*by, "items"))


def basket_bitmaps(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., block, item, w0, w1, ...): which baskets of a block hold the item, one bit each.

    Baskets of one group stand together, so a block is filled by few groups.
    """
    by = list(by)
    spread = baskets.select(*by, "items")
    if by:
        spread = spread.repartitionByRange(*by, F.xxhash64("items")).sortWithinPartitions(*by)
    place = F.monotonically_increasing_id()
    lines = spread.select(*by, place.alias("place"), "items").select(
        *by, F.floor(F.col("place") / BLOCK).alias("block"), (F.col("place") % BLOCK).cast("int").alias("bit"),
        F.explode("items").alias("item"))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit") % 64)
    return lines.groupBy(*by, "block", "item").agg(*[
        F.coalesce(F.bit_or(F.when(F.floor(F.col("bit") / 64) == i, mask)), F.lit(0).cast("long")).alias(word)
        for i, word in enumerate(WORDS)])


def _n_baskets() -> Column:
    """Number of baskets in a row of bitmaps."""
    return reduce(lambda a, b: a + b, [F.bit_count(word) for word in WORDS]).cast("long")


def whole_blocks(bitmaps: DataFrame, n_baskets: int) -> DataFrame:
    """``bitmaps`` with each block in one task, and few blocks in a task however many baskets there are."""
    return bitmaps.repartition(max(16, n_baskets // (BLOCK * BLOCKS_AT_ONCE)), "block")


def itemset_support(baskets: DataFrame, candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., items, support) for candidates found in at least one basket.

    The bitmaps of a candidate's items are intersected block by block and the bits
    counted, so no basket is copied. Candidates may mix sizes. They go to the blocks: brought together by
    item, all blocks of a hot item and its many candidates would meet in one task.
    """
    return bitmap_support(whole_blocks(basket_bitmaps(baskets, by), baskets.count()), candidates, by)


def bitmap_support(bitmaps: DataFrame, candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """As :func:`itemset_support`, from the bitmaps of :func:`whole_blocks`."""
    by = list(by)
    wanted = cut_lineage(candidates.select(*by, "items").distinct())
    parts = broadcast_if_small(wanted.select(*by, "items", F.explode("items").alias("item")))
    return (bitmaps.join(parts, [*by, "item"])
            .groupBy(*by, "items", "block")
            .agg(F.count("*").alias("n"), *[F.bit_and(word).alias(word) for word in WORDS])
            .where(F.col("n") == F.size("items"))
            .groupBy(*by, "items").agg(F.sum(_n_baskets()).alias("support"))
            .where(F.col("support") > 0))


def apriori(baskets: DataFrame, min_support, by: Sequence[str] = (),
            max_size: int | None = None) -> DataFrame:
    """All frequent itemsets inside each ``by`` group, level by level.

    Returns (by..., items, size, support). Stops when a level is empty or at
    ``max_size``. Two frequent sets that differ in their last item only make a
    candidate; its bitmap is the intersection of theirs, so a level costs one join within
    the blocks, whatever the number of baskets in a block.
    """
    by = list(by)
    with Scratch(baskets.sparkSession) as scratch:
        level = scratch.store(frequent_items(baskets, min_support, by).select(*by, F.array("item").alias("items"), "support"))
        levels = [level]
        singles = basket_bitmaps(baskets, by).withColumn("items", F.array("item")).drop("item")
        sets = scratch.store(singles.join(broadcast_if_small(level.select(*by, "items")), [*by, "items"], "left_semi"))
        while max_size is None or len(levels) < max_size:
            size = F.size("items")
            keyed = sets.withColumns({"prefix": F.slice("items", 1, size - 1), "last": F.element_at("items", -1)})
            other = keyed.drop("items").withColumnsRenamed({"last": "next"} | {word: f"_{word}" for word in WORDS})
            sets = scratch.store(
                keyed.join(other, [*by, "block", "prefix"]).where("last < next")
                .select(*by, "block", F.concat("items", F.array("next")).alias("items"),
                        *[F.col(word).bitwiseAND(F.col(f"_{word}")).alias(word) for word in WORDS])
                .where(" or ".join(f"{word} <> 0" for word in WORDS)))
            counts = sets.groupBy(*by, "items").agg(F.sum(_n_baskets()).alias("support"))
            level, seen = scratch.measure(
                _with_threshold(counts, by, min_support).where(F.col("support") >= F.col("min_support"))
                .drop("min_support"), F.count("*").alias("n"))
            if not seen["n"]:
                break
            levels.append(level)
            sets = sets.join(broadcast_if_small(level.select(*by, "items")), [*by, "items"], "left_semi")
        return cut_lineage(reduce(DataFrame.unionByName, levels).select(
            *by, "items", F.size("items").alias("size"), "support"))


def counted_levels(baskets: DataFrame, min_support: int) -> DataFrame:
    """As :func:`apriori` for a single group, but each level starts from the items' bitmaps and leaves only counts.

    What is kept does not grow with the number of candidates. This suits few items in many baskets.
    """
    with Scratch(baskets.sparkSession) as scratch:
        single = scratch.store(frequent_items(baskets, min_support))
        bitmaps = scratch.store(basket_bitmaps(baskets).join(broadcast_if_small(single.select("item")), "item", "left_semi"))
        n_baskets, levels = baskets.count(), [single.select(F.array("item").alias("items"), "support")]
        while True:
            level, seen = scratch.measure(
                bitmap_support(whole_blocks(bitmaps, n_baskets), extend_itemsets(levels[-1], prune=True))
                .where(F.col("support") >= min_support), F.count("*").alias("n"))
            if not seen["n"]:
                break
            levels.append(level)
        return cut_lineage(reduce(DataFrame.unionByName, levels).select("items", F.size("items").alias("size"), "support"))


def fpgrowth(baskets: DataFrame, min_support: int, n_baskets: int | None = None) -> DataFrame:
    """All itemsets in at least ``min_support`` baskets, by MLlib FP-growth.

    MLlib takes a fraction and rounds its count threshold up, so the fraction
    is set half a basket below the absolute support.
    """
    if n_baskets is None:
        n_baskets = baskets.count()
    empty = baskets.sparkSession.createDataFrame(
        [], "items array<string>, size int, support long")
    if n_baskets == 0 or min_support > n_baskets:
        return empty
    model = FPGrowth(itemsCol="items", minSupport=(min_support - 0.5) / n_baskets,
                     minConfidence=1.0).fit(baskets.select("items"))
    return (model.freqItemsets
            .select(F.array_sort("items").alias("items"),
                    F.size("items").alias("size"),
                    F.col("freq").cast("long").alias("support")))


def son_candidates(baskets: DataFrame, min_support: int, shard: Column, n_shards: int) -> DataFrame:
    """Itemsets frequent in at least one shard at 1/``n_shards`` of the support.

    A set with ``count * n_shards >= min_support`` in some shard; by the
    pigeonhole principle every globally frequent set is among them.
    """
    local = -(-int(min_support) // int(n_shards))
    sharded = baskets.withColumn("_shard", shard)
    found = apriori(sharded, local, by=["_shard"])
    return found.select("items", "size").distinct()


def son(baskets: DataFrame, min_support: int, shard: Column, n_shards: int):
    """Two-pass SON: (candidates, frequent itemsets with support)."""
    candidates = cut_lineage(son_candidates(baskets, min_support, shard, n_shards))
    counted = itemset_support(baskets, candidates.select("items"))
    frequent = (counted.where(F.col("support") >= min_support)
                .select("items", F.size("items").alias("size"), "support"))
    return candidates, frequent


def frequent_itemsets(baskets: DataFrame, min_support: int, method: str = "fpgrowth",
                      shard: Column | None = None, n_shards: int = 4) -> DataFrame:
    """All itemsets of any size in at least ``min_support`` baskets.

    ``method``: "fpgrowth" (MLlib), "apriori" (level-wise joins), "levels" (the
    same for few items in many baskets) or "son"
    (two passes over ``n_shards`` shards given by the ``shard`` column).
    All give the same answer.
    """
    if method == "fpgrowth":
        return fpgrowth(baskets, min_support)
    if method == "apriori":
        return apriori(baskets, min_support)
    if method == "levels":
        return counted_levels(baskets, min_support)
    if method == "son":
        if shard is None:
            shard = F.pmod(F.xxhash64(*[c for c in baskets.columns if c not in ("items", "n_lines")]),
                           F.lit(n_shards))
        return son(baskets, min_support, shard, n_shards)[1]
    raise ValueError(f"unknown method {method!r}")


def itemsets_by_size(itemsets: DataFrame) -> DataFrame:
    """(size, position, items): 1-based position within each size, items order.

    Arrays of strings compare element by element, a shorter prefix first.
    Positions come from a range-partitioned global index, so no single task
    holds all itemsets of one size.
    """
    sized = itemsets.select(F.size("items").cast("int").alias("size"), "items")
    indexed = dense_rank_index(sized, ["size", "items"], "gidx")
    starts = indexed.groupBy("size").agg(F.min("gidx").alias("start"))
    return (indexed.join(F.broadcast(starts), "size")
            .select("size", (F.col("gidx") - F.col("start") + 1).alias("position"), "items"))


def frequent_sequences(days: DataFrame, min_support: int, n_histories: int) -> DataFrame:
    """(products, length, support): items that at least ``min_support`` histories hold on ever later days.

    ``days`` has (key, day, items), one row per day of a history. Sequences have two items or
    more and may be of any length.
    """
    histories = days.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("day", "items"))).alias("days")).select(
        F.transform("days", lambda d: d["items"]).alias("sequence"))
    if min_support > n_histories:
        return days.sparkSession.createDataFrame([], "products array<string>, length int, support long")
    # As for FP-growth, the share lies half a history below the number that it stands for.
    spans = PrefixSpan(minSupport=(min_support - 0.5) / n_histories, maxPatternLength=2**31 - 1)
    found = spans.findFrequentSequentialPatterns(histories)
    return (found.where((F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1))
            .select(F.flatten("sequence").alias("products"), F.size("sequence").alias("length"),
                    F.col("freq").alias("support")))
