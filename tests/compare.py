"""Comparing a Spark result with DuckDB reference SQL, row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("token_lines", "game_lines", "grid_rows", "card_lines", "almanac_lines", "race_lines",
          "digit_words", "category_limits", "map_stages")


def run_duckdb(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return decimal.Decimal(repr(v)).normalize() if v != int(v) else int(v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else v.normalize()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same(df, sql: str, data_dir: str):
    cols, expected = run_duckdb(sql, data_dir)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = normalized(spark_rows(df, cols))
    exp = normalized(expected)
    if got != exp:
        missing = [r for r in exp if r not in set(got)][:5]
        extra = [r for r in got if r not in set(exp)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; missing {missing}; extra {extra}")
