"""Mixtures of sources in chosen proportions, dealt out over shards.

Each source's documents are put in a random order by a keyed hash and read
as one long run of words, which starts over when the source has to repeat.
The run is cut into blocks. A splitting tree then decides how many blocks of
each source every shard gets: each node halves its blocks at random without
replacement (a multivariate hypergeometric draw) until a node is a shard. The
next blocks of each source's run go to the shards in these numbers, so no two
shards share a block and the totals are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.text import stage

MOST_REPEATS = 3
BUCKET_ROWS = 20_000  # documents ordered together in one step
WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, for the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.select("source").distinct().withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1.0)


def source_targets(sizes: DataFrame, weights: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Share the words of all sources by weight.

    ``sizes`` has ``source`` and ``source_size``. A target stops at ``most``
    times its source's size and the others share what it leaves. There is one
    row per source, so one task can hold them.
    """
    known = sizes.join(weights, sizes.source.eqNullSafe(weights.source)).select(sizes["*"], "weight").withColumn(
        "cap", F.col("source_size") * most)
    # Sources reach their cap in the order of cap by weight. ``level`` is what a
    # weight of 1 gets if just the sources before this one are capped.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    before, here = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    levels = known.withColumn("level", left / F.sum("weight").over(here)).withColumn(
        "free_level", F.when(F.col("cap") / F.col("weight") > F.col("level"), F.col("level")))
    first_free = F.first("free_level", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("target", F.coalesce(F.least("cap", F.col("weight") * first_free), "cap").cast(
        "double")).select("source", "source_size", "target")


def _uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0 ** -53)


def _hypergeometric(population: Column, good: Column, draws: Column, *keys: Column) -> Column:
    """How many of ``draws`` from ``population`` without replacement are among the ``good``."""
    mean = draws * good / F.greatest(population, F.lit(1))
    reach = 12 * F.sqrt(mean * (1 - good / F.greatest(population, F.lit(1)))) + 12
    # Beyond twelve deviations nothing is ever drawn.
    low = F.greatest(F.lit(0).cast("long"), draws - population + good, F.floor(mean - reach))
    high = F.least(draws, good, F.ceil(mean + reach))
    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("total"), F.lit(0).cast("long").alias("pick"))

    def step(s, k):
        total = s["total"] + s["weight"]
        return F.struct(
            (s["weight"] * (good - k) * (draws - k) / ((k + 1.0) * (population - good - draws + k + 1.0))
             ).alias("weight"),
            total.alias("total"),
            F.when(_uniform(*keys, k) * total < s["weight"], k).otherwise(s["pick"]).alias("pick"))

    return F.aggregate(F.sequence(low, high), start, step, lambda s: s["pick"])


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal ``blocks`` of each ``source`` out over ``shards`` (a power of two) of equal size.

    Returns ``source`` and ``ends``: for each shard the end of its blocks in
    the source's run. All sources of a node are held in one row.
    """
    nodes = quotas.agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("none"),
        F.col("blocks").cast("long").alias("n")))).alias("left")).withColumn("node", F.lit(1).cast("long"))
    for _ in range(shards.bit_length() - 1):
        total = F.aggregate("left", F.lit(0).cast("long"), lambda s, q: s + q["n"])
        start = F.struct(total.alias("population"), F.floor((total + F.col("node") % 2) / 2).alias("draws"),
                         F.array().cast("array<bigint>").alias("taken"))

        def draw(s, q):
            k = _hypergeometric(s["population"], q["n"], s["draws"], F.lit(seed), F.col("node"), q["name"], q["none"])
            return F.struct((s["population"] - q["n"]).alias("population"), (s["draws"] - k).alias("draws"),
                            F.concat(s["taken"], F.array(k)).alias("taken"))

        halves = nodes.withColumn("taken", F.aggregate("left", start, draw, lambda s: s["taken"]))
        part = lambda n: F.zip_with("left", "taken", lambda q, k: F.struct(
            q["name"].alias("name"), q["none"].alias("none"), n(q, k).alias("n")))
        nodes = halves.select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), part(lambda q, k: k).alias("left")),
            F.struct((F.col("node") * 2 + 1).alias("node"), part(lambda q, k: q["n"] - k).alias("left")),
        )).alias("half")).select("half.*")
    order = Window.partitionBy("q.name", "q.none").orderBy("node")
    return (nodes.select("node", F.explode("left").alias("q"))
            .withColumn("end", F.sum("q.n").over(order)).groupBy("q.name", "q.none")
            .agg(F.array_sort(F.collect_list("end")).alias("ends"))
            .select(F.when(~F.col("none"), F.col("name")).alias("source"), "ends"))


def mix_sources(docs: DataFrame, weights: DataFrame, shards: int = 16, block_words: int = 10_000,
                seed: int = 0) -> DataFrame:
    """Mix whole sources by weight; the mix has as many words as ``docs``.

    Returns a row per row of ``docs``: ``doc_id``, ``draw`` (keyed hash of id
    and text), ``size`` (words), ``source``, ``source_size``, ``target`` and
    ``copies``, an array of (``shard``, ``place``, ``words``). A document has
    one entry each time the mix takes it; ``place`` orders a shard at random.
    At most one document per source is cut, where its target ends, and has
    fewer ``words`` than its size. Null and empty texts have size 0 and are
    never taken; null is a source of its own. Every source needs a weight
    above 0. Reruns agree.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = stage(docs.select("doc_id", "source", draw.alias("draw"), F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")))
    # A source is put in order bucket by bucket of the hash, so that no task holds a whole source.
    buckets = max(1, sized.count() // BUCKET_ROWS)
    sized = sized.withColumn("bucket", F.floor(
        F.shiftrightunsigned("draw", 11) * F.lit(2.0 ** -53) * buckets).cast("long"))
    sums = stage(sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")))
    sizes = sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    targets = stage(source_targets(sizes, weights))
    quotas = targets.select("source", F.ceil(F.floor("target") / block_words).alias("blocks"))
    ends = split_quotas(quotas, shards, seed)
    plan = targets.join(ends, targets.source.eqNullSafe(ends.source)).select(targets["*"], "ends")
    starts = sums.withColumn("bucket_start", F.sum("bucket_size").over(
        Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size"))
    starts = starts.join(plan, starts.source.eqNullSafe(plan.source)).select(
        starts["*"], "source_size", "target", "ends")

    placed = sized.join(starts, sized.source.eqNullSafe(starts.source) & (sized.bucket == starts.bucket)).select(
        sized["*"], "bucket_start", "source_size", "target", "ends")
    # Unsigned as for the buckets, so that the order is the same for any number of them.
    inside = Window.partitionBy("source", "bucket").orderBy(
        F.shiftrightunsigned("draw", 11), "draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("start", F.col("bucket_start") + F.sum("size").over(inside) - F.col("size"))

    def copy(turn):
        start = F.col("start") + turn * F.col("source_size")
        return F.struct(
            F.size(F.filter("ends", lambda end: end <= F.floor(start / block_words))).alias("shard"),
            F.xxhash64("draw", turn).alias("place"),
            F.least("size", F.floor("target") - start).alias("words"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), copy), lambda c: c["words"] > 0)
    return placed.select("doc_id", "draw", "size", "source", "source_size", "target", copies.alias("copies"))


def write_order(docs: DataFrame, mix: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs``, repeated as the mix takes them, shuffled within each shard.

    Texts stay whole: a cut document is taken if the mix has at least half of it.
    """
    taken = mix.select(F.col("doc_id").alias("mix_id"), F.col("draw").alias("mix_draw"), F.explode(F.filter(
        "copies", lambda c: c["words"] * 2 >= F.col("size"))).alias("mix_copy")).distinct()
    joined = docs.join(taken, docs.doc_id.eqNullSafe(taken.mix_id)
                       & (F.xxhash64(F.lit(seed), docs.doc_id, docs.text) == taken.mix_draw))
    return (joined.repartitionByRange("mix_copy.shard", "mix_copy.place").sortWithinPartitions("mix_copy.shard", "mix_copy.place")
            .select(docs["*"]))
