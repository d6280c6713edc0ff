"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as _dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__), repr(x)) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, normalise(rel.fetchall())


def assert_same(df, con, sql, ordered: bool = False):
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns differ:\n{df.columns}\n{cols}"
    if ordered:
        got = [tuple(_norm(v) for v in r) for r in df.collect()]
        exp = [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]
        assert got == exp
        return
    got = spark_rows(df)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"first difference:\n spark  {g}\n duckdb {e}"
