"""Run a job and the DuckDB statement stating its result, and compare the rows.

Rows are compared as multisets after canonicalising values: decimals to four
places, floats to nine significant digits, NaN and NULL kept apart.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = (
    "item_card sku_card item_barcode item_price item_ledger store_location order_header order_line "
    "posted_invoice posted_credit_memo web_order_line web_return rfm_segment"
).split()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return "<null>"
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.0001")))
    if isinstance(v, float):
        if math.isnan(v):
            return "<nan>"
        if v == 0:
            return "0"
        return f"{v:.9g}"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    return str(v)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(canon(r[c]) for c in cols) for r in df.collect()]


def sql_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"SQL lacks columns {missing}")
    idx = [names.index(c) for c in cols]
    return [tuple(canon(r[i]) for i in idx) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    cols, got = spark_rows(spark_df)
    want = sql_rows(con, sql, cols)
    g, w = Counter(got), Counter(want)
    if g == w:
        return None
    extra = list((g - w).elements())[:limit]
    lack = list((w - g).elements())[:limit]
    return (
        f"rows spark={len(got)} sql={len(want)}; columns {cols}\n"
        f"  only in spark: {extra}\n  only in sql:   {lack}"
    )
