"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

INPUT_TABLES = [
    "claim_lines",
    "bronze_lines",
    "silver_header",
    "silver_item",
    "code_tables",
    "ingest_log",
    "member_keys",
]
JSON_COLUMNS = {"document", "section", "json", "jsonObject"}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        return json.dumps(json.loads(value), ensure_ascii=False)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, bool):
        return value
    if hasattr(value, "asDict"):
        return tuple((k, norm(v, column)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, column) for v in value)
    if isinstance(value, dict):
        return tuple((k, norm(v, column)) for k, v in value.items())
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(norm(r[i], c) for i, c in enumerate(cols)) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(norm(v, c) for v, c in zip(r, cols)) for r in rel.fetchall())


def difference(spark_df, con, sql: str, limit: int = 3) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    s_cols, s = spark_rows(spark_df)
    d_cols, d = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs duckdb {d_cols}"
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (
        f"rows differ: spark {sum(s.values())} duckdb {sum(d.values())}; "
        f"only in spark {len(list((s - d).elements()))}: {only_s}; only in duckdb {len(list((d - s).elements()))}: {only_d}"
    )
