"""Compare a query's Spark result with its DuckDB reference SQL.

Rows are compared as multisets after normalising values: floats are
rounded to 9 significant digits, structs and maps are flattened, and
timestamps are compared as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["subscribers", "calls", "members", "links", "extract_rows"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, sf_dir: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    cur = con.execute(sql)
    # DuckDB returns both structs and maps as dicts; the declared column
    # type tells them apart. Structs compare as their field values in order.
    is_struct = [str(d[1]).upper().startswith("STRUCT") for d in cur.description]
    out = []
    for r in cur.fetchall():
        out.append(tuple(_norm(tuple(x.values()) if s and isinstance(x, dict) else x) for x, s in zip(r, is_struct)))
    return sorted(out, key=repr)


def compare(df, sql: str, sf_dir: str) -> tuple[bool, str]:
    a = spark_rows(df)
    b = duck_rows(sql, sf_dir)
    if a == b:
        return True, f"{len(a)} rows match"
    sa, sb = set(a), set(b)
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {list(sa - sb)[:3]}; only duckdb: {list(sb - sa)[:3]}"
