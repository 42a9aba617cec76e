"""What the loaders set aside, for every raw table, as one tidy report.

Each loader returns its clean rows and a one-row frame of counts: lines
read and lines set aside by reason. This job stacks those counts into
(table, measure, n) rows so a data team can watch input quality over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import (load_friend_edges, load_points, load_purchases,
                                   load_ratings)


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _tidy(table: str, report: DataFrame) -> DataFrame:
    measures = report.columns
    stacked = F.expr("stack({}, {})".format(
        len(measures), ", ".join(f"'{m}', CAST(`{m}` AS BIGINT)" for m in measures)))
    return report.select(F.lit(table).alias("table"), stacked.alias("measure", "n"))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table, measure, n): lines read and set aside by each loader, by reason."""
    reports = [
        ("purchases", load_purchases(spark, _path(data_dir, "purchases")).report),
        ("reviews", load_ratings(spark, _path(data_dir, "reviews")).report),
        ("friend_links", load_friend_edges(spark, _path(data_dir, "friend_links")).report),
        ("feature_points", load_points(spark, _path(data_dir, "feature_points")).report),
    ]
    out = _tidy(*reports[0])
    for table, report in reports[1:]:
        out = out.unionByName(_tidy(table, report))
    return out
