"""Global order positions without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def dense_rank_index(df: DataFrame, order_cols: Sequence[str], out_col: str = "idx",
                     n_ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the zero-based position of each row in ``order_cols`` order.

    Rows are range-partitioned on the order, numbered inside each range, and
    shifted by the row counts of the earlier ranges (one small row per
    range). The keys should be unique; ties get distinct, arbitrary positions.
    """
    spark = df.sparkSession
    if n_ranges is None:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = cut_lineage(df.repartitionByRange(n_ranges, *order_cols)
                         .withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order_cols)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(out_col, (F.row_number().over(within) - 1 + F.col("_offset")).cast("long"))
            .drop("_range", "_offset"))


def running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str,
                n_ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows up to this one.

    Rows are ordered by the unique ``order_col``. As in
    :func:`dense_rank_index`, each range of the order sums its own rows and
    adds the totals of the earlier ranges, so no task sees every row.
    """
    spark = df.sparkSession
    if n_ranges is None:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = cut_lineage(df.repartitionByRange(n_ranges, order_col)
                         .withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy("_range").agg(F.sum(value_col).alias("_t"))
    offsets = totals.select(
        "_range",
        (F.sum("_t").over(Window.orderBy("_range")) - F.col("_t")).alias("_offset"))
    within = (Window.partitionBy("_range").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(out_col, F.sum(value_col).over(within) + F.col("_offset"))
            .drop("_range", "_offset"))


def earlier_totals(df: DataFrame, key: str, moment: str, value: str,
                   n_ranges: int | None = None) -> DataFrame:
    """(key, moment, total, n): sum and number of ``value`` over the key's rows before each moment.

    Rows of the same moment do not count for each other. One row per distinct
    (key, moment); total is null and n is 0 where nothing came before. A busy key is
    spread over tasks: each range of the (key, moment) order sums its own rows, and only the first
    key of a range can have rows in earlier ones.
    """
    if n_ranges is None:
        n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    moments = df.groupBy(key, moment).agg(F.sum(value).alias("_total"), F.count(value).alias("_n"))
    ranged = cut_lineage(moments.repartitionByRange(n_ranges, key, moment)
                         .withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_range", key).agg(F.sum("_total").alias("_total"), F.sum("_n").alias("_n"))
               .select("_range", key, F.sum("_total").over(before).alias("_carried"),
                       F.sum("_n").over(before).alias("_n_carried"))
               .where(F.col("_n_carried").isNotNull()))  # at most one row per range
    within = Window.partitionBy("_range", key).orderBy(moment).rowsBetween(Window.unboundedPreceding, -1)
    own, own_n = F.sum("_total").over(within), F.sum("_n").over(within)
    zero = F.lit(0).cast("long")
    return (ranged.withColumns({"_own": own, "_own_n": own_n})
            .join(F.broadcast(carried), ["_range", key], "left")
            .select(key, moment,
                    F.when(F.coalesce("_own", "_carried").isNotNull(),
                           F.coalesce("_own", F.lit(0.0)) + F.coalesce("_carried", F.lit(0.0))).alias("total"),
                    (F.coalesce("_own_n", zero) + F.coalesce("_n_carried", zero)).alias("n")))
