"""Order-insensitive comparison of a Spark result with a DuckDB restatement."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "instruments",
    "news_articles",
    "news_archives",
    "price_bars",
    "vol_observations",
    "chart_payloads",
    "live_snapshots",
    "metric_writes",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except TypeError:
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between the two results (empty when they match)."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    problems: list[str] = []
    if scols != dcols:
        problems.append(f"columns differ: spark={scols} duckdb={dcols}")
        common = [c for c in scols if c in dcols]
        srows = [tuple(r[scols.index(c)] for c in common) for r in srows]
        drows = [tuple(r[dcols.index(c)] for c in common) for r in drows]
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark={len(srows)} duckdb={len(drows)}")
    if not ordered:
        srows, drows = sorted(srows, key=_key), sorted(drows, key=_key)
    bad = [(a, b) for a, b in zip(srows, drows) if not all(_close(x, y) for x, y in zip(a, b))]
    for a, b in bad[:limit]:
        problems.append(f"spark={a}\n      duckdb={b}")
    if bad:
        problems.append(f"{len(bad)} differing rows")
    return problems
