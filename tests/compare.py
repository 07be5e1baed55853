"""Order-insensitive comparison of a Spark DataFrame with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.quantize(decimal.Decimal("0.000001")), "f")
    if isinstance(v, float):
        if v != v:
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(values, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in values)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = [dict(zip(names, r)) for r in res.fetchall()]
    return rows_of(out, columns)


def spark_rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


def diff(spark_counter, duck_counter, limit=5):
    only_s = spark_counter - duck_counter
    only_d = duck_counter - spark_counter
    return list(only_s.items())[:limit], list(only_d.items())[:limit]
