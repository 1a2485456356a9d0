"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["statuses", "ngram_lines", "successor_maps", "text_lines", "walk_seeds"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(sorted(map(str, v.tolist()))) if isinstance(v.tolist(), list) else v.tolist()
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(sorted((tuple(x) if isinstance(x, (list, tuple)) else x) for x in v))
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows(pdf)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = duck(data_dir).execute(sql).df()
    return list(pdf.columns), rows(pdf)


def assert_same(df, data_dir: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(data_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert all(map(_same, a, b)), (a, b)


def _same(a, b) -> bool:
    """Equal values; large floats, where nine decimals are more than doubles hold
    after a different order of sums, to twelve digits."""
    return a == b or isinstance(a, float) and isinstance(b, float) and abs(a) > 1 and math.isclose(a, b, rel_tol=1e-12, abs_tol=1.1e-9)
