"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["customers", "products", "shop_orders", "order_items", "reviews", "order_updates"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).quantize(decimal.Decimal("0.01"))
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows, ordered: bool):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_key)


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Return (ok, message)."""
    mine = normalise([tuple(r) for r in spark_df.collect()], ordered)
    theirs = normalise(con.execute(sql).fetchall(), ordered)
    if mine == theirs:
        return True, f"{len(mine)} rows"
    if len(mine) != len(theirs):
        return False, f"row count {len(mine)} vs {len(theirs)}"
    for a, b in zip(mine, theirs):
        if a != b:
            return False, f"first difference: spark {a} duckdb {b}"
    return False, "differs"
