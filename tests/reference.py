"""Running reference SQL in DuckDB and comparing it with a Spark result."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pandas as pd

INPUTS = ("transactions_raw", "client_export", "merchant_export", "payment_messages")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, float):
        return round(value, 6)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df, drop=()) -> tuple[list[str], list[tuple]]:
    cols = [c for c in df.columns if c not in drop]
    return cols, sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=_key)


def sql_rows(con, sql: str, drop=()) -> tuple[list[str], list[tuple]]:
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    rows = [tuple(_norm(r[i]) for i in keep) for r in result.fetchall()]
    return [names[i] for i in keep], sorted(rows, key=_key)


def assert_same(df, con, sql: str, drop=()) -> None:
    cols, got = rows_of(df, drop)
    ref_cols, want = sql_rows(con, sql, drop)
    assert cols == ref_cols
    if got != want:
        only_got = [r for r in got if r not in set(want)][:5]
        only_want = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; only in Spark {only_got}; "
                             f"only in reference {only_want}")
