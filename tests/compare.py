"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["modis_detections", "partner_detections", "risk_scores", "kmeans_centroids", "state_boundaries"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _sig(x, digits: int):
    if isinstance(x, float) and x != 0 and math.isfinite(x):
        return float(f"{x:.{digits}g}")
    return x


def _key(row, digits: int):
    return tuple((x is None, type(x).__name__, _sig(x, digits) if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; floats equal to a relative ``rel``.

    Rows are matched after sorting on values rounded to ``digits`` significant
    places, so tiny differences in floating-point summation order do not
    reorder them.
    """
    cols, drows = duck_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    srows.sort(key=lambda r: _key(r, digits))
    drows.sort(key=lambda r: _key(r, digits))
    for a, b in zip(srows, drows):
        assert _close(a, b, rel), (a, b)
