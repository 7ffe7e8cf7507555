"""Test tables, and comparison of bags of rows with floats rounded and time zones dropped."""

import datetime
import math
import os
from decimal import Decimal

import duckdb

DATA_ROOT = os.environ["TEST_DATA_DIR"]
RAW_TABLES = ("profiles", "titles", "title_listing", "list_entries")


def sf_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck_for(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x) for x in row)


def bag(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)
