"""Compare a Spark DataFrame with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["shelf_events", "shelf_csv_lines", "books", "genre_lists", "factor_lines", "served_recs"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, places) for v in value)
    return value


def normalised_rows(rows, places: int = 6):
    return sorted((tuple(_norm(v, places) for v in r) for r in rows), key=repr)


def compare(df, sql: str, base_dir: str, places: int = 6):
    """Return (spark_rows, reference_rows) normalised for comparison."""
    got = normalised_rows(df.collect(), places)
    ref = normalised_rows(duck(base_dir).execute(sql).fetchall(), places)
    return got, ref
