"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["stores", "staff", "products", "product_prices", "fx_rates", "shoppers",
          "shopper_changes", "purchases", "purchase_lines", "refunds", "stock_counts", "web_hits"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_connection(base_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def duckdb_connection(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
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
    if isinstance(v, list):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "as_tuple"):          # Decimal
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if not isinstance(x, (int, float)) else x)
                 for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:10] == str(b)[:10]
    return a == b


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, base_dir: str, rel: float = 1e-9) -> int:
    """Assert equal columns and equal rows (order-insensitive, doubles to ``rel``)."""
    exp_cols, exp_rows = duckdb_rows(sql, base_dir)
    got_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert list(spark_df.columns) == exp_cols, (spark_df.columns, exp_cols)
    assert len(got_rows) == len(exp_rows), (len(got_rows), len(exp_rows))
    got_rows.sort(key=_key)
    exp_rows.sort(key=_key)
    for g, e in zip(got_rows, exp_rows):
        assert len(g) == len(e) and all(_close(x, y, rel) for x, y in zip(g, e)), (g, e)
    return len(got_rows)
