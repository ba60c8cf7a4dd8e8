"""Row comparison between Spark results and DuckDB or hand-written expectations."""

from __future__ import annotations

import datetime as dt
import json
import math


def norm(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(sorted((k, norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    return [tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql: str, columns=None) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same(left: list[tuple], right: list[tuple], limit: int = 5) -> None:
    """Multiset equality with a readable report of the first differences."""
    from collections import Counter
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())
    only_right = list((b - a).elements())
    assert not only_left and not only_right, (
        f"{len(only_left)} rows only in result, {len(only_right)} only in expected\n"
        f"result: {only_left[:limit]}\nexpected: {only_right[:limit]}"
    )


def parsed(text):
    return None if text is None else norm(json.loads(text))
