"""Association rules from frequent itemsets, and suggestions by the rules that a history satisfies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import broadcast_if_small, cut_lineage

MIN_CONFIDENCE = 0.5
N_SUGGESTED = 5


def association_rules(itemsets: DataFrame, n_baskets: int, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(antecedent, consequent, support, confidence, lift) of every rule with enough confidence.

    ``itemsets`` holds all frequent sets (items sorted, support). Each item of a set is the
    consequent of one rule, whose antecedent is the rest of the set; that is a frequent set
    too, so its support is found by a join.
    """
    rules = itemsets.where(F.size("items") > 1).select("items", "support", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support")
    of_rest = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("rest"))
    of_one = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("alone"))
    confidence = F.col("support") / F.col("rest")
    return (rules.join(of_rest, "antecedent").where(confidence >= min_confidence).join(of_one, "consequent")
            .select("antecedent", "consequent", "support", confidence.alias("confidence"),
                    (confidence * n_baskets / F.col("alone")).alias("lift")))


def suggest(histories: DataFrame, rules: DataFrame, k: int = N_SUGGESTED) -> DataFrame:
    """(customer_id, rank, product_id, confidence): up to ``k`` new products by the rules a history satisfies.

    ``histories`` has distinct (customer_id, product_id) rows. A rule meets only customers who
    have the rarest product of its antecedent. Of a history only products that some rule names are
    gathered; the rest is checked within that row, so a customer's rules never move between tasks.
    """
    named = rules.select(F.explode(F.array_append("antecedent", F.col("consequent"))).alias("product_id")).distinct()
    known = histories.join(broadcast_if_small(named), "product_id", "left_semi")
    holders = known.groupBy("product_id").agg(F.count("*").alias("holders"))
    numbered = rules.select(F.xxhash64("antecedent", "consequent").alias("rule"), "antecedent", "consequent", "confidence")
    parts = numbered.select("rule", F.explode("antecedent").alias("product_id")).join(holders, "product_id")
    rarest = parts.groupBy("rule").agg(F.min(F.struct("holders", "product_id"))["product_id"].alias("rarest"))
    keyed = cut_lineage(numbered.join(rarest, "rule").select("rarest", "antecedent", "consequent", "confidence"))
    held = known.groupBy("customer_id").agg(F.collect_list("product_id").alias("held"))
    satisfied = (held.select("customer_id", "held", F.explode("held").alias("rarest")).join(broadcast_if_small(keyed), "rarest")
                 .where(~F.array_contains("held", F.col("consequent"))
                        & (F.size(F.array_except("antecedent", "held")) == 0)))
    best = Window.partitionBy("customer_id").orderBy(F.desc("confidence"), "product_id")
    return (satisfied.groupBy("customer_id", F.col("consequent").alias("product_id"))
            .agg(F.max("confidence").alias("confidence"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("customer_id", "rank", "product_id", "confidence"))
