"""Run a plain-SQL statement over vault tables in DuckDB and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

from vaultlens.sources.vault import SCHEMAS, table_path


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` with each vault table of ``location`` as a view."""
    con = duckdb.connect()
    try:
        for name in SCHEMAS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(location, name)}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalized(rows) -> Counter:
    """Rows as a multiset of normalized tuples."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, location: str, sql: str, ordered: bool = False) -> int:
    """Assert that ``df`` and ``sql`` return the same columns and rows; return the count."""
    cols, expected = duckdb_rows(location, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        want, have = normalized(expected), normalized(got)
        missing, extra = want - have, have - want
        assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
    return len(got)
