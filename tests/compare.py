"""Compare a Spark result with rows from DuckDB as multisets, JSON text compared as values."""

import datetime as dt
import json
from collections import Counter

import duckdb

JSON_COLUMNS = {"record", "_raw_data"}
TABLES = ("workspaces", "export_loads", "run_pages", "event_pages", "cluster_lookups", "prior_runs", "node_types")


def _norm(name, v):
    if v is None:
        return None
    if name in JSON_COLUMNS:
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, list):
        return tuple(v)
    return v


def spark_rows(df):
    cols = df.columns
    return cols, Counter(tuple(_norm(c, r[c]) for c in cols) for r in df.collect())


def duck_rows(base, sql, cols):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})")
    return Counter(tuple(_norm(c, v) for c, v in zip(cols, r)) for r in rel.fetchall())


def assert_same(df, base, sql):
    cols, got = spark_rows(df)
    exp = duck_rows(base, sql, cols)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
