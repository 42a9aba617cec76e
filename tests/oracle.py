"""Compare a Spark result with reference SQL run in DuckDB.

Rows are sorted on a coarse rendering of their values and then compared
value by value, floats with a relative tolerance: two engines sum in
different orders, so the last digits of a double may differ.
"""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["purchases", "product_catalog", "reviews", "rating_requests", "user_profiles",
          "business_profiles", "friend_links", "feature_points"]
REL_TOL = 1e-7
ABS_TOL = 1e-9


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """Python values with structs as tuples and dates as ISO strings."""
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if type(v).__name__ == "date" else v.isoformat()
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, int):
        return v
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _coarse(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if abs(v) < 1e-6 else float(f"{v:.5g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) and not isinstance(b, bool):
        if math.isnan(a) or math.isnan(float(b)):
            return math.isnan(a) and math.isnan(float(b))
        return math.isclose(a, float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return _close(b, a)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sorted(rows):
    plain = [tuple(_plain(x) for x in r) for r in rows]
    return sorted(plain, key=lambda r: repr(_coarse(r)))


def rows_of_spark(df):
    return _sorted(df.collect())


def rows_of_sql(con, sql):
    return _sorted(con.sql(sql).fetchall())


def differences(got, want):
    """Pairs of rows that differ after sorting; empty when the results agree."""
    if len(got) != len(want):
        g, w = set(map(repr, got)), set(map(repr, want))
        return [("row count", len(got), len(want), sorted(w - g)[:2], sorted(g - w)[:2])]
    return [(g, w) for g, w in zip(got, want) if not _close(g, w)]


def assert_same(df, con, sql):
    diff = differences(rows_of_spark(df), rows_of_sql(con, sql))
    assert not diff, f"{len(diff)} rows differ, first: {diff[:2]}"
