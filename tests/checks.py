"""Compare a Spark result with the rows a DuckDB query gives over the same Parquet tables.

Used by the test suite: each query with stated SQL is run both ways and the
results are compared as multisets of normalized rows.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

from pyspark.sql import DataFrame, Row


def normalize(value):
    """Plain, hashable Python values: structs and lists become tuples, floats are rounded."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` of ``root`` as view ``name``."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, [normalize(r) for r in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Collect ``df`` (a small test result) as normalized rows."""
    return df.columns, [normalize(r) for r in df.collect()]


def compare(df: DataFrame, sql: str, root: str) -> str | None:
    """None when ``df`` equals the SQL's rows as a multiset, else a short description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, root)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    s, d = Counter(s_rows), Counter(d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:3]
    only_d = list((d - s).elements())[:3]
    return (
        f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}; "
        f"only in spark {only_s!r:.600}; only in sql {only_d!r:.600}"
    )
