"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("country", "city", "countrylanguage", "indicator_revision")


def duck(location):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)):
        return float(v) if isinstance(v, Decimal) and v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v) if v != int(v) or abs(v) >= 2**63 else int(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple(("~" if v is None else (f"{v:.6g}" if isinstance(v, float) else str(v))) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def compare(spark_rows, duck_rows, columns):
    """Return a list of differences between two multisets of rows (empty if equal)."""
    s = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    d = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    if len(s) != len(d):
        only_s = Counter(map(_key, s)) - Counter(map(_key, d))
        only_d = Counter(map(_key, d)) - Counter(map(_key, s))
        return [f"row count {len(s)} vs {len(d)}; spark only {list(only_s)[:3]}; duckdb only {list(only_d)[:3]}"]
    diffs = []
    for a, b in zip(s, d):
        if not all(_close(x, y) for x, y in zip(a, b)):
            diffs.append(f"spark {a} != duckdb {b}")
            if len(diffs) >= 5:
                break
    return diffs
