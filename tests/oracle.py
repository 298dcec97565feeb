"""Run reference SQL in DuckDB over a folder of tables and compare with Spark rows."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["raw_log", "offset_ledger", "channels"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/Los_Angeles'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str):
    got = bag(tuple(r) for r in spark_df.collect())
    want = bag(duck_rows(data_dir, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
