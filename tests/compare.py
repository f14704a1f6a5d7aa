"""Result comparison for tests: Spark rows against DuckDB rows, as multisets or in order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df: DataFrame, con, sql: str, ordered: bool = False) -> int:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        assert Counter(got) == Counter(want), _diff(got, want)
    return len(got)


def _diff(got, want) -> str:
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:5]
    missing = list((w - g).elements())[:5]
    return f"{len(got)} rows vs {len(want)} expected; extra {extra}; missing {missing}"
