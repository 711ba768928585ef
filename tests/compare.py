"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["change_log", "conformed_target", "line_changes", "sql_statements", "statement_events",
          "job_catalog", "unpadded_log", "unpadded_target", "partial_log", "partial_target", "table_sources"]


def data_root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted((norm(a), norm(b)) for a, b in zip(v["key"], v["value"])))
        return tuple(sorted((norm(a), norm(b)) for a, b in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str, struct_cols=()) -> tuple[list[str], Counter]:
    """DuckDB's rows; struct columns (dicts there, Rows in Spark) compare by field values."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = Counter()
    for r in res.fetchall():
        vals = []
        for name, x in zip(names, r):
            if name in struct_cols and isinstance(x, dict):
                vals.append(tuple(norm(y) for y in x.values()))
            else:
                vals.append(norm(x))
        out[tuple(vals)] += 1
    return names, out


def diff(spark_df, con, sql: str, struct_cols=()) -> str | None:
    """None when equal as multisets with equal column names, else a description."""
    names, expected = rows_of_duck(con, sql, struct_cols)
    got = rows_of_spark(spark_df)
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: {spark_df.columns} vs {names}"
    if got == expected:
        return None
    missing = expected - got
    extra = got - expected
    return (f"rows differ: spark {sum(got.values())} duckdb {sum(expected.values())}; "
            f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}")
