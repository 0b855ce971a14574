"""Run a DuckDB statement over the parquet tables of a folder and compare its
rows with a Spark DataFrame, as multisets of normalised values."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["boxes", "cities", "incident_envelopes", "forecast_envelopes"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def compare(spark_df, folder: str, sql: str):
    """Returns (spark_rows, duck_rows, only_spark, only_duck)."""
    cols, drows = duck(folder, sql)
    srows = [tuple(norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    drows = [tuple(norm(x) for x in r) for r in drows]
    from collections import Counter

    cs, cd = Counter(srows), Counter(drows)
    return len(srows), len(drows), list((cs - cd).elements()), list((cd - cs).elements())
