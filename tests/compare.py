"""Run reference SQL with DuckDB and compare a Spark result with it."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["song_files", "listen_events", "csv_event_rows", "shop_behavior", "shop_electronics", "shop_jewelry"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def norm(v):
    """A comparable form: exact for text, integers and decimals; 12 significant digits for doubles."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v.to_integral_value() else v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.12g}"))
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return v


def diff(spark_cols, spark_rows, ref_cols, ref_rows, ordered: bool = False) -> str | None:
    """None when both results hold the same rows (as multisets, or in order); else a short report."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {spark_cols} vs {ref_cols}"
    a = [tuple(norm(v) for v in r) for r in spark_rows]
    b = [tuple(norm(v) for v in r) for r in ref_rows]
    if ordered:
        if a != b:
            return f"order or rows differ:\n spark {a[:5]}\n ref   {b[:5]}"
        return None
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        extra = list((ca - cb).elements())[:3]
        missing = list((cb - ca).elements())[:3]
        return f"{len(a)} vs {len(b)} rows; only in spark {extra}; only in reference {missing}"
    return None
