"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ["aisles", "departments", "products", "shop_orders", "order_lines_prior",
          "order_lines_train", "order_messages", "score_requests", "score_log", "model_metrics"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol) or (
            math.isinf(float(a)) and a == b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, tol: float = 1e-9, ordered: bool = False):
    cols, expected = duckdb_rows(sql, data_dir)
    got_rows = spark_df.collect()
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in got_rows]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e, tol), f"{g} != {e}"
