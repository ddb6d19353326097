"""Order-free comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("reports", "changes", "descriptions", "dupe_links", "api_responses", "new_reports")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy":
        try:
            return round(float(v), 6)
        except TypeError:
            pass
    if hasattr(v, "tolist"):
        return str([_value(x) for x in v.tolist()])
    if isinstance(v, pd.Timestamp):
        return str(v.to_pydatetime())
    if isinstance(v, (list, tuple)):
        return str([_value(x) for x in v])
    if isinstance(v, dict):
        return str({k: _value(x) for k, x in v.items()})
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_value(v) for v in rec) for rec in df.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
