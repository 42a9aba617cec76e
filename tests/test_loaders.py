"""Loaders on made-up odd rows: what is kept, merged and set aside."""

from __future__ import annotations

import datetime as dt

from quarry.sources.tables import distinct_points, simple_edges, training_ratings

WHEN = dt.datetime(2020, 1, 1)


def test_training_ratings(spark):
    # Made-up review lines: a copy of r1, a re-review of (u1, b1), broken stars.
    rows = [("r1", "u1", "b1", 4.0), ("r1", "u1", "b1", 4.0), ("r2", "u1", "b1", 2.0),
            ("r3", "u2", "b1", None), ("r4", "u2", "b2", 0.0), ("r5", "u2", "b2", 6.0),
            ("r6", "U2", "b2", 5.0)]
    df = spark.createDataFrame([(*r, 1, WHEN, "text") for r in rows],
                               "review_id string, user_id string, business_id string, "
                               "stars double, useful int, review_date timestamp_ntz, text string")
    loaded = training_ratings(df)
    got = {(r["user_id"], r["business_id"]): (r["rating"], r["n_reviews"])
           for r in loaded.rows.collect()}
    assert got == {("u1", "b1"): (3.0, 2), ("U2", "b2"): (5.0, 1)}
    report = loaded.report.first()
    assert (report["n_lines"], report["null_stars"], report["out_of_range_stars"],
            report["valid_reviews"]) == (7, 1, 2, 3)


def test_simple_edges(spark):
    # Made-up friendship lines: both directions, a repeat and a self-link.
    rows = [("a", "b"), ("b", "a"), ("a", "b"), ("c", "c"), ("B", "a")]
    df = spark.createDataFrame([(s, d, WHEN) for s, d in rows],
                               "src string, dst string, linked_at timestamp_ntz")
    loaded = simple_edges(df)
    assert sorted(tuple(r) for r in loaded.rows.collect()) == [("B", "a"), ("a", "b")]
    report = loaded.report.first()
    assert (report["n_lines"], report["self_links"], report["n_edges"],
            report["collapsed_repeats"]) == (5, 1, 2, 2)


def test_distinct_points(spark):
    # Made-up points: one delivered twice, one with nine coordinates.
    rows = [(1, 0, [0.5] * 10), (1, 0, [0.5] * 10), (2, -1, [1.0] * 10), (3, 2, [1.0] * 9)]
    df = spark.createDataFrame([(*r, WHEN, WHEN) for r in rows],
                               "point_id long, label int, features array<double>, "
                               "measured_at timestamp_ntz, arrived_at timestamp_ntz")
    loaded = distinct_points(df)
    assert sorted(r["point_id"] for r in loaded.rows.collect()) == [1, 2]
    report = loaded.report.first()
    assert (report["n_points"], report["wrong_width"]) == (3, 1)
