"""Small change logs built by the tests, in the change-log schema."""

from __future__ import annotations

import datetime

from tidemark.sources.tables import CHANGE_LOG_SCHEMA, TARGET_SCHEMA

T0 = datetime.datetime(2026, 1, 1)


def change(key, op, seq, name="n", num=1, flag=True, landed_minutes=0):
    """One change row; payloads are made up for the test, tombstones carry NULLs."""
    ts = T0 + datetime.timedelta(minutes=int(seq) if seq and str(seq).isdigit() else 0)
    if op == "D":
        return (key, None, None, None, None, None, op, seq, ts, ts + datetime.timedelta(minutes=landed_minutes))
    return (key, name, num, flag, "2026-01-01 00:00:00.000", "2026-01-01", op, seq, ts,
            ts + datetime.timedelta(minutes=landed_minutes))


def log_df(spark, rows):
    return spark.createDataFrame(rows, CHANGE_LOG_SCHEMA)


def target_df(spark, rows):
    return spark.createDataFrame([r[:9] for r in rows], TARGET_SCHEMA)


def keyed(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
