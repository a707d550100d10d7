"""Comparison of Spark results with DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

TABLES = [
    "purchase_lines", "products", "price_list", "customer_profiles", "fact_transactions", "cart_lines",
    "cart_events", "co_purchases", "category_keywords", "age_weights", "intent_patterns", "load_audit",
]


def duck(data_dir: str):
    """A DuckDB connection with every table of ``data_dir`` as a view of its own name."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def rows_equal(a, b, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(spark_df, duck_rows, columns=None, rel: float = 1e-9):
    """Compare a Spark result with DuckDB rows as multisets (order-insensitive)."""
    cols = columns or spark_df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
