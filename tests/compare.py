"""Run a job on Spark and its reference SQL on DuckDB, and compare results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def duck_with_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of a folder as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between a DataFrame and a SQL result, as readable lines."""
    rel = con.sql(sql)
    problems = []
    if list(df.columns) != list(rel.columns):
        problems.append(f"columns {df.columns} != {rel.columns}")
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    extra = sorted((got - want).elements(), key=_key)
    missing = sorted((want - got).elements(), key=_key)
    if extra or missing:
        problems.append(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"{len(extra)} unexpected e.g. {extra[:3]}; {len(missing)} missing e.g. {missing[:3]}"
        )
    return problems


def compare_rows(df: DataFrame, rows: list[tuple]) -> list[str]:
    """Differences between a DataFrame and expected rows, in any order."""
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    extra = sorted((got - want).elements(), key=_key)
    missing = sorted((want - got).elements(), key=_key)
    if not extra and not missing:
        return []
    return [
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"{len(extra)} unexpected e.g. {extra[:3]}; {len(missing)} missing e.g. {missing[:3]}"
    ]
