"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("specimens", "feed_lines", "feeds", "feed_sessions", "line_numbers", "model_centers", "model_scalers")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bytes):
        return v.decode("utf-8")
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(data_dir: str, sql: str):
    return duck(data_dir).execute(sql).fetchall()


def assert_same(df, data_dir: str, sql: str, digits: int = 6) -> None:
    got = normalized(spark_rows(df), digits)
    want = normalized(sql_rows(data_dir, sql), digits)
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ; first: {bad[0]}"
