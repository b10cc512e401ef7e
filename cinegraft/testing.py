"""Comparing a Spark result with DuckDB over the same Parquet tables.

Rows are compared as multisets: doubles rounded, arrays as tuples, NULLs kept.
"""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

TABLES = [
    "detail_pages", "list_pages", "wiki_films", "list_films", "catalogue", "ratings", "reviews",
    "feature_rows", "link_lines",
]


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):  # Decimal
        return int(v) if v == int(v) else float(v)
    return v


def rows_multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(x, places) for x in r) for r in rows)


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def compare(spark_df, root: str, sql: str, places: int = 6):
    """``(ok, message)`` comparing column names and row multisets."""
    cols, drows = duckdb_rows(root, sql)
    srows = spark_df.collect()
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} duckdb {cols}"
    a, b = rows_multiset(srows, places), rows_multiset(drows, places)
    if a == b:
        return True, f"{len(srows)} rows equal"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, f"spark {len(srows)} rows, duckdb {len(drows)}; only spark {only_s}; only duckdb {only_d}"
