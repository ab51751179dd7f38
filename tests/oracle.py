"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("claim_records", "policyholder_records", "landing_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", format(v.normalize(), "f") if v != 0 else "0")
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(canon(x) for x in v.tolist())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """The Spark DataFrame and the SQL give the same rows (as a multiset, or in order)."""
    cols = [c.lower() for c in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").fetchdf().columns]
    assert [c.lower() for c in df.columns] == cols, (df.columns, cols)
    if ordered:
        a = [tuple(canon(x) for x in r) for r in df.collect()]
        b = [tuple(canon(x) for x in r) for r in con.execute(sql).fetchall()]
        assert a == b
        return
    a, b = spark_rows(df), duck_rows(con, sql)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; spark only {only_a}; sql only {only_b}")
