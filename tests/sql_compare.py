"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import glob
import math
import os


def duck(folder):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return ("{}", tuple(sorted((str(k), canon(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def same_rows(df, con, sql):
    mine = sorted((canon(tuple(r)) for r in df.collect()), key=repr)
    theirs = sorted((canon(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)
    return mine == theirs, (len(mine), len(theirs), [r for r in mine if r not in theirs][:2], [r for r in theirs if r not in mine][:2])
