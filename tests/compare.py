"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("rx_claims", "ndc_products", "pharmacies", "data_grades", "payer_plans",
          "patient_activity")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    return cols, rows


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(df, con, sql: str, max_report: int = 5) -> None:
    cols, expected = rows_of_duck(con, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    bad = [(g, e) for g, e in zip(got, expected)
           if not all(_close(x, y) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
