"""Comparing a DataFrame with the result of a reference SQL statement run by DuckDB.

Used by the tests: the business tables of a source folder are registered as DuckDB views
under their own names, the SQL runs there, and both results are compared as multisets of
rows with the same column names.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame

from storeledger.sources.schemas import BUSINESS_TABLES
from storeledger.sources.tables import table_path


def duckdb_rows(sql: str, source: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in BUSINESS_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source, name)}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _normal(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.date() if value.time() == dt.time() else value
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(_normal(v) for v in row) for row in rows)


def differences(df: DataFrame, sql: str, source: str, limit: int = 5) -> list[str]:
    """Human-readable differences between ``df`` and the SQL result (empty when equal)."""
    columns, expected = duckdb_rows(sql, source)
    problems = []
    if [c.lower() for c in columns] != [c.lower() for c in df.columns]:
        return [f"columns differ: {df.columns} vs {columns}"]
    got = multiset(df.collect())
    want = multiset(expected)
    extra = got - want
    missing = want - got
    if extra or missing:
        problems.append(f"{sum(extra.values())} unexpected rows, {sum(missing.values())} missing rows")
        problems += [f"unexpected {r}" for r in list(extra)[:limit]]
        problems += [f"missing {r}" for r in list(missing)[:limit]]
    return problems
