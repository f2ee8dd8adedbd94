"""Compare a Spark result with SQL run on DuckDB over the same Parquet files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["seasons", "chart_catalog", "players", "score_exports", "score_feed", "stat_claims"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v))
                 for v in row)


def rows_equal(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def compare(df, con, sql, max_show: int = 5) -> list[str]:
    """Return a list of differences (empty when equal as multisets)."""
    problems = []
    cols, expected = duck_rows(con, sql)
    if list(df.columns) != cols:
        problems.append(f"columns differ: spark={df.columns} sql={cols}")
        return problems
    got = spark_rows(df)
    if len(got) != len(expected):
        problems.append(f"row counts differ: spark={len(got)} sql={len(expected)}")
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    bad = 0
    for g, e in zip(got_sorted, exp_sorted):
        if not rows_equal(g, e):
            bad += 1
            if bad <= max_show:
                problems.append(f"spark {g}\n   sql {e}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
