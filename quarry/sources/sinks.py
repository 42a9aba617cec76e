"""Report writers: itemsets, similar pairs, predictions, betweenness,
communities and clustering counters.

Writers sort with ``orderBy`` and write Spark part files; reading the part
files in name order gives the report in order. Only the itemset and
clustering reports fold many rows into one line, as their layouts require.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quoted_tuple(items: Column) -> Column:
    """('a', 'b') layout of a sorted item array."""
    inner = F.array_join(F.transform(items, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", ")
    return F.concat(F.lit("("), inner, F.lit(")"))


def itemset_lines(itemsets: DataFrame, section: int, title: str) -> DataFrame:
    """One text line per itemset size, itemsets sorted, joined by commas."""
    per_size = (itemsets.select(F.size("items").alias("size"), "items")
                .groupBy("size")
                .agg(F.array_sort(F.collect_list("items")).alias("sets"))
                .select(F.lit(section).alias("section"), F.col("size").alias("ord"),
                        F.array_join(F.transform("sets", _quoted_tuple), ",").alias("value")))
    spark = itemsets.sparkSession
    head = spark.createDataFrame([(section, -1, title)], "section int, ord int, value string")
    gap = spark.createDataFrame([(section, 1 << 30, "")], "section int, ord int, value string")
    return head.unionByName(per_size).unionByName(gap)


def write_itemsets(candidates: DataFrame, frequent: DataFrame, path: str) -> None:
    """Two-section report: candidates, then frequent itemsets, a line per size."""
    lines = (itemset_lines(candidates, 0, "Candidates:")
             .unionByName(itemset_lines(frequent, 1, "Frequent Itemsets:")))
    (lines.orderBy("section", "ord").select("value").coalesce(1)
     .write.mode("overwrite").text(path))


def write_similar_pairs(pairs: DataFrame, path: str,
                        id_cols=("business_id_1", "business_id_2")) -> None:
    """CSV with a header, rows sorted by both ids."""
    a, b = id_cols
    (pairs.select(a, b, "similarity").orderBy(a, b)
     .write.mode("overwrite").option("header", True).csv(path))


def write_predictions(pred: DataFrame, path: str) -> None:
    """CSV ``user_id,business_id,prediction``, one row per requested pair."""
    (pred.select("user_id", "business_id", "prediction").orderBy("user_id", "business_id")
     .write.mode("overwrite").option("header", True).csv(path))


def write_betweenness(scores: DataFrame, path: str) -> None:
    """Lines ``('src', 'dst'), score``, by score descending, then src, dst."""
    line = F.format_string("('%s', '%s'), %s", "src", "dst",
                           F.col("betweenness").cast("string"))
    (scores.orderBy(F.desc(F.round("betweenness", 9)), "src", "dst").select(line.alias("value"))
     .write.mode("overwrite").text(path))


def community_lines(members: DataFrame, vertex: str = "vertex",
                    community: str = "community") -> DataFrame:
    """(size, members, value): quoted sorted ids of each community."""
    grouped = (members.groupBy(community)
               .agg(F.array_sort(F.collect_list(vertex)).alias("members"))
               .select(F.size("members").alias("size"), "members"))
    value = F.array_join(F.transform("members", lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ", ")
    return grouped.withColumn("value", value)


def write_communities(members: DataFrame, path: str, vertex: str = "vertex",
                      community: str = "community") -> None:
    """One line per community, ``'a', 'b'``; by size, then member ids."""
    (community_lines(members, vertex, community).orderBy("size", "members").select("value")
     .write.mode("overwrite").text(path))


def write_cluster_report(rounds: DataFrame, labels: DataFrame, path: str) -> None:
    """Round counters, a blank line, then ``point_id,cluster_id`` rows by id."""
    spark = labels.sparkSession
    fixed = spark.createDataFrame(
        [(0, 0, "The intermediate results:"), (2, 0, ""), (3, 0, "The clustering results:")],
        "section int, ord long, value string")
    round_lines = rounds.select(
        F.lit(1).alias("section"), F.col("round").cast("long").alias("ord"),
        F.format_string("Round %d: %d,%d,%d,%d", "round", "ds_points", "cs_clusters",
                        "cs_points", "rs_points").alias("value"))
    label_lines = labels.select(
        F.lit(4).alias("section"), F.col("point_id").cast("long").alias("ord"),
        F.format_string("%d,%d", "point_id", "cluster_id").alias("value"))
    (fixed.unionByName(round_lines).unionByName(label_lines)
     .orderBy("section", "ord").select("value")
     .write.mode("overwrite").text(path))
