"""Compare a Spark result with an independent DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("customers", "branches", "products", "deposit_accounts", "loan_accounts",
          "deposit_snapshots", "loan_snapshots")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _same(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, Decimal) or isinstance(b, Decimal):
            a, b = float(a), float(b)
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row, key_idx):
    return tuple((row[i] is None, row[i] if row[i] is not None else 0) for i in key_idx)


def assert_same_rows(spark_df, con, sql: str, key: list[str], as_of: dt.date | None = None) -> None:
    """The Spark frame and the SQL result hold the same rows, matched on ``key``. A statement that
    holds ``$as_of`` is given the as-of date."""
    columns = spark_df.columns
    duck = con.execute(sql, {"as_of": as_of} if "$as_of" in sql else {})
    duck_cols = [d[0] for d in duck.description]
    duck_rows = duck.fetchall()
    assert duck_cols == columns, (duck_cols, columns)
    spark_rows = [tuple(r) for r in spark_df.collect()]
    key_idx = [columns.index(k) for k in key]
    spark_rows.sort(key=lambda r: _sort_key(r, key_idx))
    duck_rows.sort(key=lambda r: _sort_key(r, key_idx))
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    for s_row, d_row in zip(spark_rows, duck_rows):
        for name, s_val, d_val in zip(columns, s_row, d_row):
            assert _same(s_val, d_val), (name, [s_row[i] for i in key_idx], s_val, d_val)
