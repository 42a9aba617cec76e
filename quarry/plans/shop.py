"""Jobs over the grocery chain's shop lines: baskets and frequent itemsets.

A basket is one day's purchases of one customer. Customer numbers are
written with and without leading zeros, so they are normalized first.
Baskets with more than ``more_than`` lines (repeats count) are mined;
the support threshold is max(8, ceil(B / 100)) for B kept baskets.

Every job takes the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clustering
from quarry.operators import itemsets as it
from quarry.operators import rules
from quarry.session import cut_lineage
from quarry.sources import sinks
from quarry.sources.tables import PURCHASES_SCHEMA, customer_number, load_purchases, load_reviews, read_table, sale_date

MORE_THAN = 5
N_SHARDS = 4
N_SEGMENTS = 5


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shop lines: txn_date date, customer_id (no leading zeros), product_id."""
    return load_purchases(spark, _path(data_dir, "purchases")).rows.select(
        "txn_date", "customer_id", "product_id")


def baskets(spark: SparkSession, data_dir: str, item: str = "product_id") -> DataFrame:
    """One basket per (txn_date, customer_id) with sorted distinct items."""
    lines = load_purchases(spark, _path(data_dir, "purchases")).rows
    return it.build_baskets(lines, ["txn_date", "customer_id"], item)


def large_baskets(spark: SparkSession, data_dir: str, item: str = "product_id") -> DataFrame:
    """Baskets with more than five lines (repeated lines count), the ones that are mined."""
    return it.filter_baskets(baskets(spark, data_dir, item), MORE_THAN)


@dataclass
class Mined:
    baskets: DataFrame
    n_baskets: int
    min_support: int


def _kept(spark: SparkSession, data_dir: str, item: str = "product_id") -> Mined:
    kept = cut_lineage(large_baskets(spark, data_dir, item))
    n = kept.count()
    return Mined(kept, n, it.support_threshold(n))


def frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in at least S large baskets: (product_id, support)."""
    m = _kept(spark, data_dir)
    return (it.frequent_items(m.baskets, m.min_support)
            .select(F.col("item").alias("product_id"), "support"))


def frequent_pairs(m: Mined) -> DataFrame:
    return it.apriori(m.baskets, m.min_support, max_size=2).where(F.col("size") == 2)


def extend_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-3 unions of two frequent pairs, without subset pruning."""
    m = _kept(spark, data_dir)
    return it.extend_itemsets(frequent_pairs(m).select("items"), prune=False)


def itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support of every size-3 candidate found in at least one large basket."""
    m = _kept(spark, data_dir)
    candidates = it.extend_itemsets(frequent_pairs(m).select("items"), prune=False)
    return it.itemset_support(m.baskets, candidates)


def basket_itemsets(spark: SparkSession, data_dir: str, method: str = "fpgrowth") -> DataFrame:
    """Every product set in at least S large baskets: (items, size, support)."""
    m = _kept(spark, data_dir)
    return it.frequent_itemsets(m.baskets, m.min_support, method=method)


def customer_shard(n_shards: int = N_SHARDS):
    """Customer number modulo ``n_shards`` from its last digits (any length).

    Valid for divisors of 100: a number and its last two digits agree modulo 4.
    """
    return F.pmod(F.substring("customer_id", -2, 2).cast("int"), F.lit(n_shards))


def son_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets frequent in some customer shard (mod 4) at a quarter of S."""
    m = _kept(spark, data_dir)
    return it.son_candidates(m.baskets, m.min_support, customer_shard(), N_SHARDS)


def itemsets_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets laid out by size and lexicographic position."""
    return it.itemsets_by_size(basket_itemsets(spark, data_dir))


def monthly_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent product sets per calendar month, each with its own threshold."""
    kept = large_baskets(spark, data_dir).withColumn(
        "month", F.date_format("txn_date", "yyyy-MM"))
    kept = cut_lineage(kept)
    thresholds = (kept.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
                  .select("month", it.support_threshold_col(F.col("n")).alias("min_support")))
    return it.apriori(kept, cut_lineage(thresholds), by=["month"]).select(
        "month", "items", F.col("size").cast("int"), "support")


def subclass_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product subclasses bought together: baskets of trimmed subclass codes."""
    m = _kept(spark, data_dir, item="subclass")
    # Nearly all subclasses are frequent. FP-growth would copy most of every basket for each of its items.
    return it.frequent_itemsets(m.baskets, m.min_support, method="levels").select(
        "items", F.col("size").cast("int"), "support")


def co_reviewed_businesses(spark: SparkSession, data_dir: str, min_businesses: int = 3) -> DataFrame:
    """Sets of businesses reviewed by at least S of the same users.

    One basket per user: the distinct businesses with any review line.
    Users with fewer than ``min_businesses`` businesses are left out.
    """
    reviews = load_reviews(spark, _path(data_dir, "reviews"))
    user_baskets = (reviews.groupBy("user_id")
                    .agg(F.array_sort(F.collect_set("business_id")).alias("items"))
                    .where(F.size("items") >= min_businesses))
    user_baskets = cut_lineage(user_baskets)
    n = user_baskets.count()
    return it.frequent_itemsets(user_baskets, it.support_threshold(n)).select(
        "items", F.col("size").cast("int"), "support")


def basket_itemsets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly itemset job's result: every frequent product set with support."""
    return basket_itemsets(spark, data_dir)


def run_basket_itemsets_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Nightly job: mine with two-pass SON and write the itemset report.

    The report has a candidates section and a frequent-itemsets section,
    one line per itemset size, itemsets sorted. Returns the counts.
    """
    m = _kept(spark, data_dir)
    candidates, frequent = it.son(m.baskets, m.min_support, customer_shard(), N_SHARDS)
    frequent = cut_lineage(frequent)
    sinks.write_itemsets(candidates, frequent, out_dir)
    return {"baskets": m.n_baskets, "min_support": m.min_support,
            "candidates": candidates.count(), "frequent": frequent.count()}


def product_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product tends to join a basket that holds certain others, with confidence and lift."""
    m = _kept(spark, data_dir)
    frequent = cut_lineage(it.frequent_itemsets(m.baskets, m.min_support))
    return rules.association_rules(frequent, m.n_baskets)


def run_product_association_rules(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write the rules as JSON lines, surest first, then by antecedent and consequent; return their number."""
    found = cut_lineage(product_association_rules(spark, data_dir))
    found.orderBy(F.desc("confidence"), "antecedent", "consequent").write.json(out_dir)
    return found.count()


def customer_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five products that a customer never bought, by the rules that their purchases satisfy."""
    lines = read_table(spark, _path(data_dir, "purchases"), PURCHASES_SCHEMA)
    histories = cut_lineage(lines.select(customer_number(F.col("customer_id")).alias("customer_id"), "product_id")
                            .dropna().distinct())
    return rules.suggest(histories, cut_lineage(product_association_rules(spark, data_dir)))


def product_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that at least a fifth of the customers buy on later days after others, in order of purchase."""
    lines = purchases(spark, data_dir)
    days = cut_lineage(lines.groupBy(F.col("customer_id").alias("key"), F.col("txn_date").alias("day"))
                       .agg(F.array_sort(F.collect_set("product_id")).alias("items")))
    n = days.select("key").distinct().count()
    return it.frequent_sequences(days, it.support_threshold(n, divisor=5), n)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's last purchase, shopping days and spend, and one of five segments by them; 1 spends most."""
    lines = read_table(spark, _path(data_dir, "purchases"), PURCHASES_SCHEMA).select(
        customer_number(F.col("customer_id")).alias("customer_id"), sale_date(F.col("txn_date")).alias("day"), "price")
    lines = lines.where("customer_id is not null and day is not null")
    found = lines.groupBy("customer_id").agg(
        F.max("day").alias("last"), F.count_distinct("day").alias("n_days"), F.coalesce(F.sum("price"), F.lit(0)).alias("spend"))
    latest = F.lit(lines.agg(F.max("day")).first()[0]).cast("date")
    customers = cut_lineage(found.select(
        "customer_id", F.datediff(latest, "last").cast("long").alias("recency_days"), "n_days",
        F.col("spend").cast("long").alias("spend")))
    logs = [F.log1p(F.greatest(c, F.lit(0))) for c in ("recency_days", "n_days", "spend")]
    shape = customers.agg(*[f(x).alias(f"{name}{i}") for i, x in enumerate(logs)
                            for name, f in (("mean", F.avg), ("width", F.stddev_pop))]).first()
    scaled = [(x - shape[f"mean{i}"]) / shape[f"width{i}"] if shape[f"width{i}"] else F.lit(0.0)
              for i, x in enumerate(logs)]
    points = customers.select(F.col("customer_id").alias("point_id"), F.array(*scaled).alias("features"))
    clusters = cut_lineage(clustering.kmeans(points, N_SEGMENTS).withColumnRenamed("point_id", "customer_id"))
    joined = customers.join(clusters, "customer_id")
    order = joined.groupBy("cluster_id").agg(F.avg("spend").alias("mean")).selectExpr(
        "cluster_id", "cast(row_number() over (order by mean desc, cluster_id) as int) segment")  # five rows
    return joined.join(F.broadcast(order), "cluster_id").select(
        "customer_id", "recency_days", "n_days", "spend", "segment")
