"""Run reference SQL in DuckDB over a data folder and compare with Spark rows."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, result.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def same_rows(spark_rows, duck: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    a = normalise(spark_rows)
    b = normalise(duck)
    if not ordered:
        a = sorted(a, key=repr)
        b = sorted(b, key=repr)
    if a == b:
        return True, ""
    extra = [r for r in a if r not in b][:5]
    missing = [r for r in b if r not in a][:5]
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    detail = f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {extra}; only duckdb {missing}"
    if first is not None:
        detail += f"; first difference at {first}: {a[first]} vs {b[first]}"
    return False, detail
