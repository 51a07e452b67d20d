"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.01")), "f") if v == v.quantize(decimal.Decimal("0.01")) else format(v, "f")
    if isinstance(v, float):
        return format(round(v, 6), ".6f")
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return str(v)


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, x or "") for x in r))


def assert_same_rows(df, folder: str, sql: str, columns: list[str] | None = None) -> int:
    """Spark frame and DuckDB query hold the same multiset of rows (by column name)."""
    cols, expected = duckdb_rows(folder, sql)
    columns = columns or df.columns
    assert sorted(c.lower() for c in cols) == sorted(c.lower() for c in columns), (cols, columns)
    index = {c.lower(): i for i, c in enumerate(cols)}
    expected = [tuple(r[index[c.lower()]] for c in columns) for r in expected]
    actual = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    a, e = canonical(actual), canonical(expected)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; only in Spark: {sorted(sa - se, key=str)[:5]}; "
            f"only in SQL: {sorted(se - sa, key=str)[:5]}"
        )
    return len(a)
