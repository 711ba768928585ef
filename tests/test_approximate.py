"""Approximate jobs against exact answers, within the error each one promises."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tidemark.plans import log_analytics, statement_analytics
from tidemark.sources.tables import table_path


def _within_rank(values, reported, q, tolerance=0.01):
    """``reported`` lies between the sorted values at the ranks allowed around ceil(q n)."""
    values = sorted(values)
    n = len(values)
    slack = max(1, math.floor(tolerance * n))
    exact = max(1, math.ceil(q * n))
    lo, hi = max(1, exact - slack), min(n, exact + slack)
    return values[lo - 1] <= reported <= values[hi - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_keys_per_day_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    log = spark.read.parquet(table_path(root, "change_log")).collect()
    exact, rows = defaultdict(set), Counter()
    for r in log:
        if r["Identificator"] is not None:
            exact[r["commit_ts"].date()].add(r["Identificator"])
            rows[r["commit_ts"].date()] += 1
    got = {r["commit_date"]: r for r in log_analytics.approx_distinct_keys_daily(spark, root).collect()}
    assert set(got) == set(exact)
    for day, keys in exact.items():
        assert abs(got[day]["approx_keys"] - len(keys)) <= 0.05 * len(keys)
        assert got[day]["n_rows"] == rows[day]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rows_per_key_quantiles(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    counts = Counter(r[0] for r in spark.read.parquet(table_path(root, "change_log")).select("Identificator").collect()
                     if r[0] is not None)
    values = list(counts.values())
    got = log_analytics.approx_change_quantiles(spark, root).first()
    assert got["n_keys"] == len(values) and got["max_rows"] == max(values)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        assert _within_rank(values, got[name], q)


def test_latency_quantiles_per_job(spark, data_dir):
    root = f"{data_dir}/odd"
    per_job = defaultdict(list)
    for r in statement_analytics.statement_latency(spark, root).collect():
        if r["total_seconds"] is not None:
            per_job[r["job_name"]].append(r["total_seconds"])
    got = {r["job_name"]: r for r in statement_analytics.approx_latency_quantiles(spark, root).collect()}
    assert set(got) == set(per_job)
    for job, values in per_job.items():
        assert got[job]["n"] == len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank(values, got[job][name], q)
